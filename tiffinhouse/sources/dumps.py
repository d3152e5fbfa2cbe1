"""Import document collection dumps, which are directories of JSON Lines files."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.sources.schemas import to_ddl

CORRUPT_RECORD_COLUMN = "damaged_line"

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class ImportedDump:
    """A dump's typed `documents`, and a `quarantine` with the raw text of each corrupt line."""

    documents: DataFrame
    quarantine: DataFrame


def import_dump(
    spark: SparkSession, dump_dir: str, columns: Mapping[str, str], target_dir: str
) -> ImportedDump:
    """Convert a dump to Parquet in `target_dir`, which must not exist, parsing each line once.

    Lines that are not a single JSON object or do not match the declared `columns` are quarantined
    in a separate partition and never produce partial documents. Blank lines are skipped.
    """
    lines_df = spark.read.text(dump_dir).where(F.trim("value") != "")
    # Spark's parser stops after a line's first object. Wrap the line to detect trailing content.
    wrapped_json = F.concat(F.lit('{"document":'), "value", F.lit(',"ended":true}'))
    schema = f"document struct<{to_ddl(columns)}>, ended boolean, unparsed string"
    parsed_df = lines_df.select(
        "value",
        F.inline(F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS))),
    )

    is_corrupt = F.expr("document is null or ended is null or unparsed is not null")
    flagged_df = parsed_df.select(
        "document.*",
        F.when(is_corrupt, F.col("value")).alias(CORRUPT_RECORD_COLUMN),
        is_corrupt.alias("damaged"),
    )
    flagged_df.write.partitionBy("damaged").parquet(target_dir)

    stored_df = spark.read.schema(flagged_df.schema).parquet(target_dir)
    return ImportedDump(
        documents=stored_df.where(~F.col("damaged")).select(*columns),
        quarantine=stored_df.where(F.col("damaged")).select(CORRUPT_RECORD_COLUMN),
    )
