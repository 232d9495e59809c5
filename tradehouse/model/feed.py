"""Schema of the customs feed, which delivers one item CSV and one sub-item CSV per month."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

DEFAULT_YEAR = 2025

# Month names as they appear in the feed's file names, in calendar order.
MONTHS = (
    "ENERO",
    "FEBRERO",
    "MARZO",
    "ABRIL",
    "MAYO",
    "JUNIO",
    "JULIO",
    "AGOSTO",
    "SEPTIEMBRE",
    "OCTUBRE",
    "NOVIEMBRE",
    "DICIEMBRE",
)

TEXT = "string"
MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,3)"
RATE = "decimal(18,4)"


@dataclass(frozen=True)
class Field:
    """A feed column: its warehouse name, its cleaned type and an optional CSV header override."""

    name: str
    type: str = TEXT
    spelled: str | None = None

    @property
    def header(self) -> str:
        return self.spelled or self.name.upper().replace("_", " ")


@dataclass(frozen=True)
class Level:
    """One of the feed's two levels of detail.

    ``grain`` should uniquely identify a row, though the feed contains duplicates. ``amount`` is the
    column summed as a control total between layers, and ``description`` is the free-text column
    that describes the goods.
    """

    name: str
    file_suffix: str
    fields: tuple[Field, ...]
    grain: tuple[str, ...]
    amount: str
    description: str

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def raw_schema(self) -> str:
        """Schema of rows that are parsed into fields but not yet cleaned."""
        return ", ".join(
            [*(f"{name} {TEXT}" for name in self.columns), "file_month int"]
        )

    @property
    def clean_schema(self) -> str:
        """Schema of cleaned rows; ``file_month`` is the month of a row's source file."""
        return ", ".join(
            [*(f"{f.name} {f.type}" for f in self.fields), "file_month int"]
        )

    def file_name(self, year: int, month: int) -> str:
        return f"{year}_{MONTHS[month - 1]}{self.file_suffix}.csv"


ITEM = Level(
    name="item",
    file_suffix="_Nivel_Item",
    grain=("despacho_cifrado", "item"),
    amount="imponible_usd",
    description="mercaderia",
    # Columns of an item file, in the order in which they are usually delivered.
    fields=(
        Field("despacho_cifrado"),
        Field("operacion"),
        Field("destinacion"),
        Field("regimen"),
        Field("oficializacion", "date"),
        Field("cancelacion", "date"),
        Field("anio", "smallint", spelled="AÑO"),
        Field("mes"),
        Field("aduana"),
        Field("cotizacion", RATE),
        Field("medio_transporte"),
        Field("canal"),
        Field("item", "int"),
        Field("pais_origen"),
        Field("pais_destino", spelled="PAIS PROCEDENCIA/DESTINO"),
        Field("uso"),
        Field("unidad_medida", spelled="UNIDAD MEDIDA ESTADISTICA"),
        Field("cantidad_estadistica", QUANTITY),
        Field("kilo_neto", QUANTITY),
        Field("kilo_bruto", QUANTITY),
        Field("fob_usd", MONEY, spelled="FOB DOLAR"),
        Field("flete_usd", MONEY, spelled="FLETE DOLAR"),
        Field("seguro_usd", MONEY, spelled="SEGURO DOLAR"),
        Field("imponible_usd", MONEY, spelled="IMPONIBLE DOLAR"),
        Field("imponible_gs", "decimal(20,2)"),
        Field("ajuste_incluir", MONEY, spelled="AJUSTE A INCLUIR"),
        Field("ajuste_deducir", MONEY, spelled="AJUSTE A DEDUCIR"),
        Field("posicion"),
        Field("rubro"),
        Field("desc_capitulo"),
        Field("desc_partida"),
        Field("desc_posicion"),
        Field("mercaderia"),
        Field("marca_item"),
        Field("acuerdo"),
        Field("derecho", MONEY),
        Field("isc", MONEY),
        Field("servicio", MONEY),
        Field("renta", MONEY),
        Field("iva", MONEY),
        Field("otros", MONEY),
        Field("total", MONEY),
    ),
)

SUBITEM = Level(
    name="subitem",
    file_suffix="",
    grain=("despacho_cifrado", "item", "numero_subitem"),
    amount="cantidad_subitem",
    description="desc_subitem",
    # Columns of a sub-item file. The unit price header is misspelled in the source feed.
    fields=(
        Field("despacho_cifrado"),
        Field("item", "int"),
        Field("numero_subitem", "int"),
        Field("operacion"),
        Field("destinacion"),
        Field("regimen"),
        Field("oficializacion", "date"),
        Field("cancelacion", "date"),
        Field("aduana"),
        Field("pais_origen"),
        Field("pais_destino", spelled="PAIS PROCEDENCIA/DESTINO"),
        Field("posicion"),
        Field("unidad_medida", spelled="UNIDAD MEDIDA ESTADISTICA"),
        Field("cantidad_subitem", QUANTITY),
        Field("precio_unitario", RATE, spelled="PRECION UNITARIO SUBITEM"),
        Field("desc_subitem"),
        Field("marca_subitem"),
        Field("acuerdo"),
    ),
)

LEVELS = (ITEM, SUBITEM)


def parse_month_numbers(names: Iterable[str]) -> list[int]:
    """Convert case-insensitive month names to distinct month numbers, in calendar order."""
    months = {name.upper() for name in names}
    if not months or not months.issubset(MONTHS):
        raise ValueError(
            f"months must be one or more of {', '.join(MONTHS)}; got {sorted(months)}"
        )
    return sorted(MONTHS.index(name) + 1 for name in months)
