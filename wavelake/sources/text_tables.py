"""A typed measurement table over landed comma-delimited text.

Landed lines are typed leniently: one trailing carriage return is dropped, an empty line
gives no row, fields split on every comma (no quoting), missing fields are NULL and
extra ones ignored, the token ``null`` or an empty field is NULL, integers are a sign and
digits in range (spaces around allowed), amplitudes a plain decimal rounded half up to
four places.  The rules are SQL expressions, so the same text defines the catalog view
over the files and the DataFrame jobs over a lines table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelake.schemas import MEASUREMENTS

_INT = r"^\\s*[+-]?[0-9]+\\s*$"
_DEC = r"^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$"


def _clean_line(col: str) -> str:
    return f"regexp_replace({col}, '\\r\\\\z', '')"


def _field(i: int) -> str:
    raw = f"get(_f, {i})"
    return f"CASE WHEN {raw} IN ('null', '') THEN NULL ELSE {raw} END"


def _typed(i: int, dtype: T.DataType) -> str:
    f = _field(i)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return f"CASE WHEN {f} RLIKE '{_INT}' THEN try_cast(trim({f}) AS {dtype.simpleString()}) END"
    if isinstance(dtype, T.DecimalType):
        return f"CASE WHEN {f} RLIKE '{_DEC}' THEN try_cast(trim({f}) AS {dtype.simpleString()}) END"
    return f


def measurement_select_sql(line: str = "line") -> tuple[str, str, list[str]]:
    """(fields generator, where clause, select list) typing ``line`` as a measurement.

    The generator gives one row, ``_f``, for each line.  Filters on typed columns stay behind
    it, so a line is split once, however many fields they look at.
    """
    fields = f"explode(array(split({_clean_line(line)}, ',', -1)))"
    where = f"{_clean_line(line)} <> ''"
    select = [f"{_typed(i, f.dataType)} AS {f.name}" for i, f in enumerate(MEASUREMENTS.fields)]
    return fields, where, select


def typed_measurement_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Type each text line of ``lines`` as a measurement row (see module rules)."""
    fields, where, select = measurement_select_sql(line)
    return (lines.where(F.expr(where))
            .select(F.expr(fields).alias("_f"))
            .selectExpr(*select))


def declare_measurement_text_table(spark: SparkSession, database: str, name: str, path: str) -> DataFrame:
    """Declare ``database.name`` over the landed text files at ``path``.

    ``database.name_lines`` is an external text table over the files (dropping it keeps
    them); ``database.name`` is a view typing each line with the declared measurement
    schema.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    raw = f"{database}.{name}_lines"
    spark.sql(f"DROP TABLE IF EXISTS {raw}")
    spark.sql(f"CREATE TABLE {raw} (line STRING) USING text OPTIONS (wholetext 'false') LOCATION '{path}'")
    fields, where, select = measurement_select_sql("line")
    spark.sql(f"""CREATE OR REPLACE VIEW {database}.{name} AS
                  SELECT {", ".join(select)} FROM (SELECT {fields} AS _f FROM {raw} WHERE {where})""")
    return spark.table(f"{database}.{name}")


# Strict text of each landed measurement field: what an exact import writes.
STRICT_FIELD_PATTERNS = {
    "measurement_id": r"^.+$",
    "detector_id": r"^[+-]?[0-9]+$", "galaxy_id": r"^[+-]?[0-9]+$", "astrophysicist_id": r"^[+-]?[0-9]+$",
    "measurement_time": r"^[+-]?[0-9]+$",
    "amplitude_1": r"^[+-]?[0-9]{1,3}\.[0-9]{4}$", "amplitude_2": r"^[+-]?[0-9]{1,3}\.[0-9]{4}$",
    "amplitude_3": r"^[+-]?[0-9]{1,3}\.[0-9]{4}$",
    "mt_time": r"^[+-]?[0-9]+$",
}


def line_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """Landed lines that an exact import would not have written, with the reason.

    After dropping one trailing carriage return: 'blank_line', 'short_line' (under nine
    fields), 'extra_fields' (over nine), else 'bad_value' naming the first field that is
    neither the null token nor strict text for its column (signed digits within the
    integer type's range; amplitudes with exactly four decimals).  Other columns pass
    through.
    """
    clean = F.regexp_replace(F.col(line), "\r\\z", "")
    fields = F.split(clean, ",", -1)
    out = lines.select(*lines.columns, clean.alias("_clean"), fields.alias("_f"))
    first_bad = None
    for i, fld in enumerate(MEASUREMENTS.fields):
        text = F.get(F.col("_f"), i)
        valid = text.rlike(STRICT_FIELD_PATTERNS[fld.name])
        if isinstance(fld.dataType, (T.IntegerType, T.LongType)):
            valid = valid & text.try_cast(fld.dataType).isNotNull()
        bad = ~(valid | (text == F.lit("null")))
        first_bad = (F.when(bad, F.lit(fld.name)) if first_bad is None
                     else first_bad.when(bad, F.lit(fld.name)))
    n = F.size(F.col("_f"))
    width = len(MEASUREMENTS.fields)
    reason = (F.when(F.col("_clean") == F.lit(""), F.lit("blank_line"))
              .when(n < width, F.lit("short_line"))
              .when(n > width, F.lit("extra_fields"))
              .when(first_bad.isNotNull(), F.lit("bad_value")))
    field = F.when(reason == F.lit("bad_value"), first_bad)
    return (out.select(*lines.columns, reason.alias("reason"), field.alias("field"))
            .where(F.col("reason").isNotNull()))
