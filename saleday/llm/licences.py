"""Licence detection by canonical digest: normalise a text, hash it, and join it to known licences.

The normalisation follows the SPDX matching guidelines. Only digests, never the texts, are passed
downstream of the scan.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_prepend,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from saleday.llm.licence_texts import iter_known_texts
from saleday.llm.text import let, text_or_empty
from saleday.operators.joins import lookup
from saleday.sources.small import create_local_df

# Variant to canonical spelling, applied after spaces and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\h*+\d{4}).*+"
    r"(?:\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*+$)?"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)]\h"
_PUNCTUATION = r"[^\p{L}\p{N}&+\n]+"


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in (licence_id, text) rows. Use a union to add more, e.g. the SPDX list."""
    return create_local_df(
        spark, list(iter_known_texts()), "licence_id string, text string"
    )


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Match each (doc_id, text) row against any number of (licence_id, text) rows.

    Texts match if they differ only in case, punctuation, whitespace, list markers, copyright lines
    and `EQUIVALENT_SPELLINGS`. Returns per row: `doc_id`, the SHA-256 `digest` of its canonical
    text, the `licence_id` matching the full text (the smallest if several match, null if none
    does), and the sorted `licence_ids` matching the full text or any complete line.

    Null text is treated as empty, and text that is empty after normalisation never matches.
    Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    canonical_text = _remove_newlines(_normalize_text(text_or_empty()))
    known_digests_df = (
        licences.filter((canonical_text != "") & col("licence_id").isNotNull())
        .groupBy(_canonical_digest(canonical_text).alias("unit"))
        .agg(collect_set("licence_id").alias("ids"))
    )

    def hash_text_and_lines(stripped: Column) -> Column:
        return transform(
            array_prepend(split(stripped, "\n"), _remove_newlines(stripped)),
            _canonical_digest,
        )

    digests_df = docs.select(
        "doc_id",
        let(_normalize_text(text_or_empty()), hash_text_and_lines).alias("units"),
    )
    exploded_units = posexplode_outer("units").alias("line", "unit")
    units_df = digests_df.select(
        "doc_id", col("units")[0].alias("digest"), exploded_units
    )
    is_full_text = col("line") == 0
    return (
        lookup(units_df, known_digests_df, ["unit"], spread_by=["doc_id", "line"])
        .filter(is_full_text | col("ids").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(is_full_text, array_min("ids"))).alias("licence_id"),
            sort_array(array_distinct(flatten(collect_set("ids")))).alias(
                "licence_ids"
            ),
            count_if(is_full_text).alias("n_rows"),
        )
        .withColumn("n_rows", explode(sequence(lit(1), "n_rows")))
        .drop("n_rows")
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase each line and strip copyright notices, list markers, punctuation and spaces."""
    cleaned = regexp_replace(
        lower(text), f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    return regexp_replace(cleaned, _PUNCTUATION, "")


def _remove_newlines(stripped: Column) -> Column:
    return replace(stripped, lit("\n"))


def _canonical_digest(stripped: Column) -> Column:
    def replace_spelling(text: Column, spelling_pair: tuple[str, str]) -> Column:
        return replace(text, *map(lit, spelling_pair))

    return sha2(reduce(replace_spelling, EQUIVALENT_SPELLINGS.items(), stripped), 256)
