"""The star schema: twelve dimensions shared by an item fact and a sub-item fact."""

from __future__ import annotations

from dataclasses import dataclass

from tradehouse.model.feed import ITEM, SUBITEM, Level

# Surrogate key, name and code of the unknown member that every dimension uses for missing values.
UNKNOWN_KEY = -1
UNKNOWN_NAME = "NO DEFINIDO"
UNKNOWN_CODE = "ND"

# The two operation types that reports refer to explicitly.
IMPORT = "IMPORTACION"
EXPORT = "EXPORTACION"

# Partition column of both facts: the first day of the month in which a row was filed.
FILING_MONTH = "mes_oficializacion"


@dataclass(frozen=True)
class Attribute:
    """A descriptive dimension column, populated from the item column ``source``."""

    name: str
    source: str
    unknown: str | None = None


@dataclass(frozen=True)
class Dimension:
    """A dimension table.

    ``unknown`` is the business key of its unknown member. Items populate every dimension; sub-items
    add members only where ``fed_by_subitems`` is set.
    """

    name: str
    business_key: str
    unknown: str | None = UNKNOWN_NAME
    attributes: tuple[Attribute, ...] = ()
    fed_by_subitems: bool = False

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_sk"


DATE = Dimension("fecha", "fecha", unknown=None, fed_by_subitems=True)
OPERATION = Dimension("operacion", "operacion")
PROCEDURE = Dimension(
    "destinacion",
    "cod_destinacion",
    unknown=UNKNOWN_CODE,
    attributes=(Attribute("descripcion", "regimen", UNKNOWN_NAME),),
)
REGIME = Dimension("regimen", "regimen")
OFFICE = Dimension("aduana", "aduana")
COUNTRY = Dimension("pais", "pais", fed_by_subitems=True)
PRODUCT = Dimension(
    "producto",
    "posicion_ncm",
    unknown=UNKNOWN_CODE,
    attributes=(
        Attribute("rubro", "rubro", UNKNOWN_NAME),
        Attribute("desc_capitulo", "desc_capitulo"),
        Attribute("desc_partida", "desc_partida"),
        Attribute("desc_posicion", "desc_posicion"),
    ),
)
TRANSPORT = Dimension("medio_transporte", "medio_transporte")
CHANNEL = Dimension("canal", "canal", unknown=UNKNOWN_CODE)
UNIT = Dimension("unidad_medida", "unidad_medida")
AGREEMENT = Dimension("acuerdo", "acuerdo")
BRAND = Dimension("marca", "marca", fed_by_subitems=True)

DIMENSIONS = (
    DATE,
    OPERATION,
    PROCEDURE,
    REGIME,
    OFFICE,
    COUNTRY,
    PRODUCT,
    TRANSPORT,
    CHANNEL,
    UNIT,
    AGREEMENT,
    BRAND,
)

# Dimensions that hold only the distinct values of one item column.
CODE_LISTS = (REGIME, OFFICE, TRANSPORT, CHANNEL, UNIT, AGREEMENT)

# Dimensions that archives store together in a single table.
SMALL_DIMENSIONS = tuple(d for d in DIMENSIONS if d not in (PRODUCT, BRAND))


@dataclass(frozen=True)
class Role:
    """A foreign key of a fact: column ``key`` replaces the cleaned column ``source``."""

    key: str
    source: str
    dimension: Dimension


@dataclass(frozen=True)
class Fact:
    """A fact table: its level's grain, its foreign keys and its pass-through columns."""

    level: Level
    roles: tuple[Role, ...]
    carried: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"fact_{self.level.name}"

    @property
    def key(self) -> str:
        return f"{self.level.name}_sk"

    @property
    def date_roles(self) -> list[Role]:
        """Foreign keys that are computed directly from the date value."""
        return [role for role in self.roles if role.dimension is DATE]

    @property
    def text_roles(self) -> list[Role]:
        """Foreign keys whose business key is a code or a name."""
        return [role for role in self.roles if role.dimension is not DATE]

    @property
    def missable_dimensions(self) -> list[Dimension]:
        """Dimensions that the fact's level does not populate, so lookups may find no match."""
        return [
            r.dimension
            for r in self.roles
            if not get_member_source_columns(self.level, r.dimension)
        ]

    @property
    def schema(self) -> str:
        """DDL schema. ``file_month`` records a row's source file so that the row can be retracted."""
        types = {field.name: field.type for field in self.level.fields}
        columns = [
            f"{self.key} bigint",
            *(f"{name} {types[name]}" for name in self.level.grain),
            *(f"{role.key} int" for role in self.date_roles),
            *(f"{role.key} bigint" for role in self.text_roles),
            *(f"{name} {types[name]}" for name in self.carried),
            "file_month int",
            f"{FILING_MONTH} date",
        ]
        return ", ".join(columns)

    def role(self, source: str) -> Role:
        return next(role for role in self.roles if role.source == source)


ITEM_FACT = Fact(
    level=ITEM,
    roles=(
        Role("fecha_oficializacion_sk", "oficializacion", DATE),
        Role("fecha_cancelacion_sk", "cancelacion", DATE),
        Role("operacion_sk", "operacion", OPERATION),
        Role("destinacion_sk", "destinacion", PROCEDURE),
        Role("regimen_sk", "regimen", REGIME),
        Role("aduana_sk", "aduana", OFFICE),
        Role("pais_origen_sk", "pais_origen", COUNTRY),
        Role("pais_destino_sk", "pais_destino", COUNTRY),
        Role("producto_sk", "posicion", PRODUCT),
        Role("medio_transporte_sk", "medio_transporte", TRANSPORT),
        Role("canal_sk", "canal", CHANNEL),
        Role("unidad_medida_sk", "unidad_medida", UNIT),
        Role("acuerdo_sk", "acuerdo", AGREEMENT),
        Role("marca_sk", "marca_item", BRAND),
    ),
    carried=(
        "uso",
        "mercaderia",
        *(f.name for f in ITEM.fields if f.type.startswith("decimal")),
    ),
)

SUBITEM_FACT = Fact(
    level=SUBITEM,
    roles=(
        *map(
            ITEM_FACT.role,
            (
                "oficializacion",
                "operacion",
                "destinacion",
                "regimen",
                "aduana",
                "pais_origen",
                "pais_destino",
                "posicion",
                "unidad_medida",
                "acuerdo",
            ),
        ),
        Role("marca_subitem_sk", "marca_subitem", BRAND),
    ),
    carried=("desc_subitem", "cantidad_subitem", "precio_unitario"),
)

FACTS = (ITEM_FACT, SUBITEM_FACT)


def get_member_source_columns(level: Level, dimension: Dimension) -> list[str]:
    """Return the level's columns whose values become members of the dimension.

    This includes the close-out date of sub-items, although their fact has no foreign key for it.
    """
    if level is SUBITEM and not dimension.fed_by_subitems:
        return []
    sources = {
        r.source
        for fact in FACTS
        for r in fact.roles
        if r.dimension.name == dimension.name
    }
    return [name for name in level.columns if name in sources]
