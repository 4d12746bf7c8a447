"""Bronze tables: raw statement rows exactly as each bank prints them.

Every data column is a nullable string; ``_sdc_filename``, ``_sdc_stream`` and
``_sdc_batched_at`` record which file and which load run produced the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LINEAGE_COLUMNS = ("_sdc_filename", "_sdc_stream", "_sdc_batched_at")


@dataclass(frozen=True)
class BankSpec:
    """How one bank's statements look and map onto the ledger."""

    bank_code: str
    table: str
    columns: tuple[str, ...]
    description_column: str
    preamble_lines: int
    landing_prefix: str
    file_suffix: str


ITAU = BankSpec(
    bank_code="itau",
    table="itau_debito",
    columns=("fecha", "concepto", "referencia", "debito", "credito", "saldo"),
    description_column="concepto",
    preamble_lines=6,
    landing_prefix="landing/itau/debito/",
    file_suffix=".xlsx",
)
SCOTIA = BankSpec(
    bank_code="scotia",
    table="scotia_debito",
    columns=("suc", "fecha", "fecha_valor", "descripcion", "comprobante", "debito", "credito"),
    description_column="descripcion",
    preamble_lines=0,
    landing_prefix="landing/scotia/debito/",
    file_suffix=".csv",
)
BBVA = BankSpec(
    bank_code="bbva",
    table="bbva_debito",
    columns=("fecha", "concepto", "referencia", "debito", "credito", "saldo"),
    description_column="concepto",
    preamble_lines=5,
    landing_prefix="landing/bbva/debito/",
    file_suffix=".csv",
)

BANKS = (ITAU, SCOTIA, BBVA)
BANK_BY_CODE = {b.bank_code: b for b in BANKS}
BRONZE_TABLES = tuple(b.table for b in BANKS)


def bronze_schema(spec: BankSpec) -> StructType:
    fields = [StructField(c, StringType(), True) for c in spec.columns]
    fields += [
        StructField("_sdc_filename", StringType(), True),
        StructField("_sdc_stream", StringType(), True),
        StructField("_sdc_batched_at", TimestampType(), True),
    ]
    return StructType(fields)


STATEMENT_FILES_SCHEMA = "path string, modification_time timestamp, length long, content binary"
FILE_MANIFEST_SCHEMA = "path string, source_modified_at timestamp, output_modified_at timestamp"
ITAU_CELLS_SCHEMA = (
    "file_name string, sheet_name string, row_number int, column_number int, cell_kind string, "
    "text_value string, number_value double, datetime_value timestamp_ntz"
)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of a source folder (``<dir>/<table>.parquet``)."""
    return spark.read.parquet(table_path(source_dir, table))


def read_bronze(spark: SparkSession, source_dir: str, spec: BankSpec) -> DataFrame:
    """Bronze rows of one bank, columns in the bank's declared order."""
    cols = [*spec.columns, *LINEAGE_COLUMNS]
    return read_table(spark, source_dir, spec.table).select(*cols)


@dataclass(frozen=True)
class Bronze:
    """The three bronze tables of one load."""

    itau: DataFrame
    scotia: DataFrame
    bbva: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> Bronze:
        return cls(
            itau=read_bronze(spark, source_dir, ITAU),
            scotia=read_bronze(spark, source_dir, SCOTIA),
            bbva=read_bronze(spark, source_dir, BBVA),
        )

    def of(self, bank_code: str) -> DataFrame:
        return getattr(self, bank_code)

    def filter(self, condition) -> Bronze:
        """The same filter applied to every bank (for incremental loads)."""
        return Bronze(
            itau=self.itau.filter(condition),
            scotia=self.scotia.filter(condition),
            bbva=self.bbva.filter(condition),
        )
