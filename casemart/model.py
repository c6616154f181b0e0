"""The notification star schema: columns, tables, sentinel values and geographic reference data.

Table names, column names and data values are in Portuguese to match the published data.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The warehouse stores no nulls. These sentinels represent missing text, a missing key or age, and the
# natural key of a dimension's default row.
UNKNOWN = "NÃO INFORMADO"
MISSING = -1
DEFAULT_NATURAL_KEY = "N/A"

# Cleaned categorical values that measures and reports depend on.
YES = "SIM"
NO = "NÃO"
MALE = "M"
FEMALE = "F"
POSITIVE = "POSITIVO"
NEGATIVE = "NEGATIVO"
CONFIRMED = "CONFIRMADOS"
DIED_OF_DISEASE = "ÓBITO PELO COVID-19"
DIED_OF_OTHER_CAUSES = "ÓBITO POR OUTRAS CAUSAS"
RECOVERED = "CURA"

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2026, 12, 31)
# Effective date of a location's first version, the date used for default rows, and the end date of current versions.
HISTORY_START = date(2020, 1, 1)
DEFAULT_DAY = date(1900, 1, 1)
OPEN_END_DATE = date(9999, 12, 31)

STATE = "ES"
OTHER_REGIONS = "OUTRAS REGIONAIS"
# Municipalities by health region, used when a load has no regions table.
HEALTH_REGIONS = {
    "METROPOLITANA": (
        "CARIACICA",
        "FUNDAO",
        "GUARAPARI",
        "SERRA",
        "VIANA",
        "VILA VELHA",
        "VITORIA",
    ),
    "NORTE": (
        "ARACRUZ",
        "BARRA DE SAO FRANCISCO",
        "COLATINA",
        "LINHARES",
        "NOVA VENECIA",
        "SAO MATEUS",
    ),
    "SUL": (
        "ALEGRE",
        "ANCHIETA",
        "CACHOEIRO DE ITAPEMIRIM",
        "ITAPEMIRIM",
        "MARATAIZES",
        "MIMOSO DO SUL",
        "PIUMA",
    ),
}


@dataclass(frozen=True)
class RegionTransfer:
    """A municipality's reassignment to the health region `after`, for notifications on or after `cutover`.

    Earlier and undated notifications use its listed region, or `before` if set. With `dates_as_text`, the cleaned
    date and the cutover are compared as strings, so a missing date sorts after the cutover.
    """

    municipality: str
    cutover: date
    after: str
    before: str | None = None
    dates_as_text: bool = False


# Dates are compared as strings for compatibility with existing warehouses, which were loaded that way.
REGION_TRANSFER = RegionTransfer(
    "ANCHIETA", date(2021, 1, 1), "METROPOLITANA", before="SUL", dates_as_text=True
)

SOURCE_ORDER = "src_order"
AGE_TEXT = "idade_na_data_notificacao"
AGE = "idade_anos"
REGION = "regional_saude"

SYMPTOMS = (
    "febre",
    "dificuldade_respiratoria",
    "tosse",
    "coriza",
    "dor_garganta",
    "diarreia",
    "cefaleia",
)
COMORBIDITIES = (
    "comorbidade_pulmao",
    "comorbidade_cardio",
    "comorbidade_renal",
    "comorbidade_diabetes",
    "comorbidade_tabagismo",
    "comorbidade_obesidade",
)
TEST_RESULT_COLUMNS = (
    "resultado_rt_pcr",
    "resultado_teste_rapido",
    "resultado_sorologia",
    "resultado_sorologia_igg",
)


@dataclass(frozen=True)
class DateRole:
    """One of a case's dates, all of which reference the role-playing calendar dimension."""

    name: str
    event: str

    @property
    def column(self) -> str:
        return f"data_{self.name}"

    @property
    def foreign_key(self) -> str:
        return f"fk_tempo_{self.name}"


NOTIFIED = DateRole("notificacao", "notified")
REGISTERED = DateRole("cadastro", "registered")
DIAGNOSED = DateRole("diagnostico", "diagnosed")
CLOSED = DateRole("encerramento", "closed")
DIED = DateRole("obito", "died")
DATE_ROLES = (NOTIFIED, REGISTERED, DIAGNOSED, CLOSED, DIED)


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are the distinct combinations of its attribute columns in the extract.

    A `versioned` dimension (SCD Type 2) has one row per member and health region.
    """

    name: str
    attributes: tuple[str, ...]
    versioned: bool = False

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"sk_{self.name}"

    @property
    def natural_key(self) -> str:
        return f"nk_{self.name}"

    @property
    def foreign_key(self) -> str:
        return f"fk_{self.name}"


LOCATION = Dimension("localidade", ("municipio", "bairro"), versioned=True)
PATIENT = Dimension(
    "paciente",
    (
        "faixa_etaria",
        "sexo",
        "raca_cor",
        "escolaridade",
        "gestante",
        "profissional_saude",
        "possui_deficiencia",
        "morador_de_rua",
    ),
)
EXAM = Dimension("exame", (*TEST_RESULT_COLUMNS, "tipo_teste_rapido"))
CLASSIFICATION = Dimension(
    "classificacao_evolucao",
    ("classificacao", "evolucao", "criterio_confirmacao", "status_notificacao"),
)
CLINICAL = Dimension(
    "clinico",
    (
        *SYMPTOMS,
        *COMORBIDITIES,
        "ficou_internado",
        "viagem_brasil",
        "viagem_internacional",
    ),
)
DIMENSIONS = (LOCATION, PATIENT, EXAM, CLASSIFICATION, CLINICAL)


@dataclass(frozen=True)
class Measure:
    """A 0/1 fact column, set when the cleaned `source` column equals `value`. Reports alias its sum as `label`."""

    column: str
    label: str
    source: str
    value: str


CONFIRMED_CASES = Measure("qtd_confirmados", "confirmed", "classificacao", CONFIRMED)
DEATHS = Measure("qtd_obitos", "deaths", "evolucao", DIED_OF_DISEASE)
OTHER_DEATHS = Measure(
    "qtd_obitos_outros", "other_deaths", "evolucao", DIED_OF_OTHER_CAUSES
)
RECOVERIES = Measure("qtd_curados", "recovered", "evolucao", RECOVERED)
MEASURES = (CONFIRMED_CASES, DEATHS, OTHER_DEATHS, RECOVERIES)
KPI_MEASURES = (CONFIRMED_CASES, DEATHS, RECOVERIES)

CALENDAR_TABLE = "dim_tempo"
CALENDAR_KEY = "sk_tempo"
FACT_TABLE = "fato_notificacoes"
FREQUENT_KEYS_TABLE = "frequent_keys"
FACT_KEY = "id_notificacao"
FACT_COUNT = "qtd_notificacao"

TEXT_COLUMNS = (
    *(role.column for role in DATE_ROLES),
    AGE_TEXT,
    *(attribute for dimension in DIMENSIONS for attribute in dimension.attributes),
)

# Column names as they appear in a text file's header: PascalCase, with two exceptions.
HEADER_NAMES = {column: column.title().replace("_", "") for column in TEXT_COLUMNS} | {
    "resultado_rt_pcr": "ResultadoRT_PCR",
    "resultado_sorologia_igg": "ResultadoSorologia_IGG",
}


def _struct_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _build_dimension_schema(dimension: Dimension) -> StructType:
    fields = _struct_fields(LongType(), dimension.key) + _struct_fields(
        StringType(), *dimension.attributes
    )
    if not dimension.versioned:
        return StructType(fields + _struct_fields(StringType(), dimension.natural_key))
    return StructType(
        fields
        + _struct_fields(StringType(), REGION, "estado", dimension.natural_key)
        + _struct_fields(DateType(), "data_inicio", "data_fim")
        + _struct_fields(IntegerType(), "versao")
        + _struct_fields(BooleanType(), "flg_atual")
    )


EXTRACT_SCHEMA = StructType(
    _struct_fields(LongType(), SOURCE_ORDER)
    + _struct_fields(StringType(), *TEXT_COLUMNS)
)
REGIONS_SCHEMA = StructType(_struct_fields(StringType(), "municipio", REGION))

SCHEMAS = {
    CALENDAR_TABLE: StructType(
        _struct_fields(IntegerType(), CALENDAR_KEY)
        + _struct_fields(DateType(), "data")
        + _struct_fields(IntegerType(), "ano", "mes")
        + _struct_fields(StringType(), "mes_nome")
        + _struct_fields(IntegerType(), "dia", "dia_semana")
        + _struct_fields(StringType(), "dia_semana_nome")
        + _struct_fields(IntegerType(), "trimestre", "semestre")
        + _struct_fields(StringType(), "ano_mes")
    ),
    **{dimension.table: _build_dimension_schema(dimension) for dimension in DIMENSIONS},
    FACT_TABLE: StructType(
        _struct_fields(LongType(), FACT_KEY)
        + _struct_fields(IntegerType(), *(role.foreign_key for role in DATE_ROLES))
        + _struct_fields(
            LongType(), *(dimension.foreign_key for dimension in DIMENSIONS)
        )
        + _struct_fields(
            IntegerType(), AGE, FACT_COUNT, *(measure.column for measure in MEASURES)
        )
    ),
}
PRIMARY_KEYS = {table: schema.names[0] for table, schema in SCHEMAS.items()}
