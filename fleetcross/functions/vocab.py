"""Vocabularies of the two vehicle registers.

Values are data: they keep the registers' own spelling (upper case, Portuguese,
NFC accents) and are matched exactly, code point for code point.
"""

from __future__ import annotations

# Raw fuel labels of the fuel register, grouped into the six fuel classes the
# estimate works with (class name -> labels that map to it).
FUEL_CLASS_LABELS: dict[str, tuple[str, ...]] = {
    "Álcool": ("ALCOOL", "ALCOOL/GAS NATURAL COMBUSTIVEL"),
    "GNV": (
        "ALCOOL/GAS NATURAL VEICULAR",
        "DIESEL/GAS NATURAL VEICULAR",
        "GAS NATURAL VEICULAR",
        "GASOLINA/ALCOOL/GAS NATURAL",
        "GASOLINA/GAS NATURAL VEICULAR",
    ),
    "Flex": ("ALCOOL/GASOLINA",),
    "Diesel": ("DIESEL", "DIESEL/GAS NATURAL COMBUSTIVEL"),
    "Elétrico": (
        "ELETRICO/FONTE EXTERNA",
        "ELETRICO/FONTE INTERNA",
        "GASOLINA/ALCOOL/ELETRICO",
        "GASOLINA/ELETRICO",
    ),
    "Gasolina": ("GASOL/GAS NATURAL COMBUSTIVEL", "GASOLINA"),
}

ALCOOL, GNV, FLEX, DIESEL, ELETRICO, GASOLINA = (
    "Álcool", "GNV", "Flex", "Diesel", "Elétrico", "Gasolina",
)
FUEL_CLASSES: tuple[str, ...] = (ALCOOL, GNV, FLEX, DIESEL, ELETRICO, GASOLINA)
MODELLED_FUEL_LABELS: tuple[str, ...] = tuple(
    label for labels in FUEL_CLASS_LABELS.values() for label in labels
)

# Lower-case ASCII column name of each fuel class, as used in wide tables and
# in the fleet result.
FUEL_CLASS_COLUMN: dict[str, str] = {
    ALCOOL: "alcool", GNV: "gnv", FLEX: "flex",
    DIESEL: "diesel", ELETRICO: "eletrico", GASOLINA: "gasolina",
}

# State labels that stand for "no state" in both registers: the three
# placeholders and the same three after a UTF-8 text was misread as Latin-1.
PLACEHOLDER_STATES: tuple[str, ...] = (
    "Não Identificado",
    "Não se Aplica",
    "Sem Informação",
    "NÃ£o Identificado",
    "NÃ£o se Aplica",
    "Sem InformaÃ§Ã£o",
)

AUTOMOVEL, UTILITARIO, CAMINHONETE, CAMIONETA = (
    "AUTOMOVEL", "UTILITARIO", "CAMINHONETE", "CAMIONETA",
)
CAMINHAO, CAMINHAO_TRATOR, MICROONIBUS, ONIBUS = (
    "CAMINHAO", "CAMINHAO TRATOR", "MICROONIBUS", "ONIBUS",
)
MOTOCICLETA, MOTONETA = "MOTOCICLETA", "MOTONETA"

# The ten vehicle types the estimate models.
MODELLED_TYPES: tuple[str, ...] = (
    AUTOMOVEL, UTILITARIO, CAMINHONETE, CAMIONETA, CAMINHAO,
    CAMINHAO_TRATOR, MICROONIBUS, ONIBUS, MOTOCICLETA, MOTONETA,
)
# Light types share the cell's electric vehicles.
LIGHT_TYPES: tuple[str, ...] = (AUTOMOVEL, UTILITARIO, CAMINHONETE, CAMIONETA)
# Types that take the diesel left over for pickups and vans.
HEAVY_DIESEL_TYPES: tuple[str, ...] = (CAMINHAO, CAMINHAO_TRATOR, MICROONIBUS, ONIBUS)
PICKUP_TYPES: tuple[str, ...] = (CAMINHONETE, CAMIONETA)
# Types with a single fuel: type -> fuel column suffix.
SINGLE_FUEL_TYPES: dict[str, str] = {
    CAMINHAO: "diesel", CAMINHAO_TRATOR: "diesel", MICROONIBUS: "diesel",
    ONIBUS: "diesel", MOTOCICLETA: "gasolina", MOTONETA: "gasolina",
}


def type_label(vehicle_type: str) -> str:
    """Result spelling of a register type: lower case, blanks removed."""
    return vehicle_type.replace(" ", "").lower()


# The 20 (type, fuel class) pairs the estimate fills, in register spelling:
# the allowed-pairs dictionary.
TYPE_FUEL_PAIRS: tuple[tuple[str, str], ...] = (
    (AUTOMOVEL, GNV), (AUTOMOVEL, FLEX), (AUTOMOVEL, ALCOOL),
    (AUTOMOVEL, GASOLINA), (AUTOMOVEL, ELETRICO),
    (CAMINHAO, DIESEL), (CAMINHAO_TRATOR, DIESEL),
    (CAMINHONETE, GASOLINA), (CAMINHONETE, DIESEL), (CAMINHONETE, ELETRICO),
    (CAMIONETA, GASOLINA), (CAMIONETA, DIESEL), (CAMIONETA, ELETRICO),
    (MICROONIBUS, DIESEL), (MOTOCICLETA, GASOLINA), (MOTONETA, GASOLINA),
    (ONIBUS, DIESEL),
    (UTILITARIO, FLEX), (UTILITARIO, GASOLINA), (UTILITARIO, ELETRICO),
)

# The 20 wide columns of the fleet estimate, TYPE_FUEL, in result order.
FLEET_COLUMNS: tuple[str, ...] = (
    "automovel_flex", "automovel_gasolina", "automovel_alcool", "automovel_gnv",
    "automovel_eletrico",
    "utilitario_flex", "utilitario_gasolina", "utilitario_eletrico",
    "caminhonete_diesel", "caminhonete_gasolina", "caminhonete_eletrico",
    "camioneta_diesel", "camioneta_gasolina", "camioneta_eletrico",
    "caminhao_diesel", "caminhaotrator_diesel", "microonibus_diesel",
    "onibus_diesel", "motocicleta_gasolina", "motoneta_gasolina",
)
