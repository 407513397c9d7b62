"""Extract certificate fields offline with a tagger distilled from earlier LLM responses.

Each text is split into cells: the text after a colon, a grid cell, or a standalone line. Cells that
match a value in an accepted response become training examples for that field. A naive Bayes model then
learns each field's captions and token shapes for the languages and layouts in the ledger. It does not
generalize like an LLM, so entirely new layouts still require LLM extraction.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.functions.numbers import parse_decimal_comma
from calibrant.functions.text import extract_key, normalized_equals
from calibrant.functions.times import parse_day_first
from calibrant.operators.joins import lookup_join
from calibrant.operators.shaping import alias_columns, single_row_df, union_all
from calibrant.operators.spreading import repartition_small_input
from calibrant.plans.models.certificates import (
    CERTIFICATE_ID_PATTERN,
    filter_accepted,
    is_incomplete,
)
from calibrant.storage import materialize

TAGGER_NAME = "field-tagger"
TAGS = (
    "other",
    "certificate_id",
    "serial_number",
    "calibration_date",
    "temperature",
    "humidity",
)
NUM_HASH_FEATURES = 2**14
SMOOTHING = 0.001
# Number of leading terms that describe a cell's context. The remaining terms describe its content.
CONTEXT_TERMS = 2


def _extract_reading_part(cell: Column, part: int) -> Column:
    """Extract the value (1) or uncertainty (2) from ``value ± uncertainty``, converting decimal commas to points."""
    return F.nullif(
        F.translate(F.trim(F.split_part(cell, F.lit("±"), F.lit(part))), ",", "."),
        F.lit(""),
    )


def cells(documents: DataFrame) -> DataFrame:
    """Explode ``raw_text`` into one row per non-blank ``cell``, with its position (``place``) and feature ``terms``."""
    passthrough_columns = [name for name in documents.columns if name != "raw_text"]
    line_pairs = F.arrays_zip(
        F.col("lines").alias("line"), F.array_prepend("lines", "").alias("above")
    )
    lines = (
        documents.withColumn("lines", F.split("raw_text", "\n"))
        .select(*passthrough_columns, F.posexplode(line_pairs).alias("line_no", "pair"))
        .select(*passthrough_columns, "line_no", "pair.*")
    )
    line = F.col("line")
    prev_line = F.col("above")
    cell = F.trim("cell")
    in_grid = line.contains("|")
    caption = F.when(in_grid, F.get(F.split(prev_line, r"\|"), "cell_no")).otherwise(
        F.regexp_extract(line, "^([^:]*):", 1)
    )
    cell_values = F.when(in_grid, F.split(line, r"\|")).otherwise(
        F.array(F.regexp_replace(line, "^[^:]*:", ""))
    )
    features = {
        "caption": F.trim(caption),
        "heading": F.when(prev_line.rlike("[0-9:|]"), "").otherwise(prev_line),
        "shape": F.regexp_replace(
            F.regexp_replace(cell, r"\p{L}+", "a"), "[0-9]+", "9"
        ),
        "tens": F.regexp_extract(cell, r"^([0-9])[0-9](?:[.,][0-9]*)? *±", 1),
        "uncertainty": F.regexp_extract(cell, r"± *([0-9])", 1),
    }
    return (
        lines.select("*", F.posexplode(cell_values).alias("cell_no", "cell"))
        .filter(cell != "")
        .select(
            *passthrough_columns,
            cell.alias("cell"),
            F.struct("line_no", "cell_no").alias("place"),
            F.array(
                *(
                    F.concat_ws("=", F.lit(name), F.lower(value))
                    for name, value in features.items()
                )
            ).alias("terms"),
        )
    )


def build_training_examples(texts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count cells by feature terms and tag, using documents with a complete, accepted response."""
    cell = F.col("cell")
    reading = parse_decimal_comma(_extract_reading_part(cell, 1))
    tag_conditions = {
        "certificate_id": cell == F.col("certificate_id"),
        "serial_number": normalized_equals(cell, F.col("serial_number")),
        "calibration_date": parse_day_first(cell) == F.col("calibration_date"),
        "temperature": reading == F.col("nominal_temperature_c"),
        "humidity": reading == F.col("nominal_humidity_pct"),
    }
    label = F.coalesce(
        *(
            F.when(condition, TAGS.index(tag))
            for tag, condition in tag_conditions.items()
        ),
        F.lit(0),
    )
    training_docs = lookup_join(
        repartition_small_input(texts),
        materialize(filter_accepted(parsed).filter(~is_incomplete())),
        "pdf_filename",
        "inner",
    )
    return cells(training_docs).groupBy("terms", label.alias("label")).count()


def tag_fields(
    documents: DataFrame, examples: DataFrame, id_format: str = CERTIFICATE_ID_PATTERN
) -> DataFrame:
    """Train the tagger and extract each document's eight fields as strings, using the highest-confidence cells.

    If no cell is classified as a field, fall back to context features alone, e.g. for a letters-only serial number.
    """
    placeholder_examples = single_row_df(examples.sparkSession).select(
        F.lit(["unseen"]).alias("terms"),
        F.explode(F.lit(list(range(len(TAGS))))).alias("label"),
        F.lit(1).alias("count"),
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="terms", outputCol="features"
    )
    training_data = hashing_tf.transform(
        materialize(union_all([examples, placeholder_examples]))
    )
    model = NaiveBayes(smoothing=SMOOTHING, weightCol="count").fit(training_data)

    documents = materialize(documents.select("pdf_filename", "raw_text"))
    term_sets = F.posexplode(
        F.array("terms", F.slice("terms", 1, CONTEXT_TERMS))
    ).alias("vagueness", "terms")
    predictions = model.transform(
        hashing_tf.transform(
            cells(documents).select("pdf_filename", "cell", "place", term_sets)
        )
    )
    sort_key = F.struct(
        "vagueness", -F.array_max(vector_to_array("probability")), "place"
    ).alias("doubt")
    best_cell_aggs = {
        tag: F.min_by("cell", F.when(F.col("prediction") == i, F.col("doubt")))
        for i, tag in enumerate(TAGS)
    }
    candidates = [
        predictions.select("pdf_filename", "cell", "prediction", sort_key),
        documents.select("pdf_filename"),
    ]
    best_cells = (
        union_all(candidates)
        .groupBy("pdf_filename")
        .agg(*alias_columns(best_cell_aggs))
    )
    fields = {
        "certificate_id": F.col("certificate_id"),
        "order_id": extract_key(F.col("certificate_id"), id_format),
        "serial_number": F.col("serial_number"),
        "calibration_date": F.col("calibration_date"),
        "raw_temperature": _extract_reading_part(F.col("temperature"), 1),
        "raw_temp_u": _extract_reading_part(F.col("temperature"), 2),
        "raw_humidity": _extract_reading_part(F.col("humidity"), 1),
        "raw_hum_u": _extract_reading_part(F.col("humidity"), 2),
    }
    return best_cells.select("pdf_filename", *alias_columns(fields))
