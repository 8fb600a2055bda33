"""Readers for the delimited files the jobs exchange.

Values arrive exactly as they were written: line breaks, quotes, separators, leading zeros
and outer white space stay, and an empty value is NULL. A file is read in one piece, since
a line break may belong to a value.

* ``read_registry_csv`` reads a registry file as filed: ';'-separated UTF-8 with a
  header, every value as text. Header names are stripped but keep their case; the
  operator key may be headed ``Registro_ANS`` or ``REGISTRO_OPERADORA``. File order
  becomes ``src_row``.
* ``read_typed_csv`` reads a headed, comma-separated stage file against a fixed
  schema and fails on any value that does not fit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarterlake.operators.ranking import dense_ids

REGISTRY_KEY_HEADERS = ["Registro_ANS", "REGISTRO_OPERADORA"]
REGISTRY_COLUMNS = {"CNPJ": "cnpj", "Razao_Social": "razao_social", "Nome_Fantasia": "nome_fantasia",
                    "Modalidade": "modalidade", "Cidade": "cidade", "UF": "uf",
                    "Data_Registro_ANS": "data_registro_ans"}


def _reader(spark: SparkSession, sep: str) -> DataFrameReader:
    return (spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8").option("multiLine", True)
            .option("lineSep", "\n").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def _text(name: str) -> Column:
    return F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`"))


def _typed(field: StructField) -> Column:
    """The field's text as its type; text that is no such value fails the job."""
    text = _text(field.name)
    value = text.try_cast(field.dataType)
    message = F.concat(F.lit(f"{field.name}: not a {field.dataType.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(value)


def read_registry_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A registry file in the column layout of the stored raw registry."""
    raw = _reader(spark, sep).csv(path)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    # File order: a file is read by one task in line order, so its path and a row counter
    # taken before any shuffle order the lines.
    ordered = raw.select("*", F.col("_metadata.file_path").alias("_f"), F.monotonically_increasing_id().alias("_m"))
    key = next((h for h in REGISTRY_KEY_HEADERS if h in raw.columns), None)
    if key is None:
        raise ValueError(f"registry file has none of the key headers {REGISTRY_KEY_HEADERS}")
    cols = [F.col(f"`{key}`").alias("registro_operadora")]
    for header, name in REGISTRY_COLUMNS.items():
        cols.append(F.col(f"`{header}`").alias(name) if header in raw.columns
                    else F.lit(None).cast("string").alias(name))
    with_order = ordered.select(*cols, "_f", "_m")
    rows = dense_ids(with_order, [F.col("_f"), F.col("_m")], id_col="src_row", start=0)
    return rows.select("src_row", *[_text(c).alias(c) for c in ["registro_operadora", *REGISTRY_COLUMNS.values()]])


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headed comma-separated file read with a fixed schema; a bad value fails the read."""
    fields = StructType.fromDDL(schema).fields
    # Spark's own CSV casts take "1,5" for 15, so values are read as text first.
    text = StructType([StructField(f.name, StringType()) for f in fields])
    return _reader(spark, ",").schema(text).option("mode", "FAILFAST").csv(path).select(*[_typed(f).alias(f.name) for f in fields])
