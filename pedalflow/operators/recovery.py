"""Count rows won back from lines that have too many commas.

Record repair splits lines at every comma, so it refuses a line whose weather holds a comma in quotes, or that ends
in surplus commas. Here the quotes are honoured: a field may stand wholly in double quotes, where commas do not
separate and a doubled quote means one. A quote anywhere else leaves the line refused, as its fields are in doubt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.operators.repair import parse_records, stripped_lines

# A field with the comma before it. Possessive repeats keep long lines from costing more than one pass.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = rf"^(?:{_FIELD})*+$"


def quoted_fields(text: Column) -> Column:
    """Fields of a CSV line, outer quotes removed; NULL if a quote stands where it does not enclose a field."""
    line = F.concat(F.lit(","), text)

    def plain(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(F.startswith(field, F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.when(F.rlike(line, F.lit(_LINE)), F.transform(F.regexp_extract_all(line, F.lit(_FIELD), F.lit(1)), plain))


def recovered_rows(lines: DataFrame) -> DataFrame:
    """Typed count rows of the too wide lines that have the right number of fields once quotes are honoured.

    Empty fields after the last expected one are surplus. Lines with an invalid count, and lines without any value,
    stay refused. One pass over the lines, without a shuffle.
    """
    fields = schemas.CSV_FIELDS
    wide = stripped_lines(lines).where(F.col("commas") >= fields).withColumn("parts", quoted_fields(F.col("text")))
    surplus = F.slice("parts", fields + 1, F.greatest(F.size("parts"), F.lit(1)))
    whole = wide.where((F.size("parts") >= fields) & F.forall(surplus, lambda f: f == ""))
    rows = parse_records(whole.withColumnRenamed("text", "record"), parts=F.col("parts"))
    return rows.where("status = 'kept'").select("source_file", "line_no", *schemas.COUNT_COLUMNS)
