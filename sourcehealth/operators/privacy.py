"""Finds text that quotes identifying values of the source, without repeating them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcehealth.functions.canonical import nfc

IDENTIFYING_COLUMNS = ("recipient_name", "phone", "full_address", "buyer_username", "buyer_user_id", "state", "city", "district", "recipient_town",
                       "zipcode", "order_sn", "pkId", "item_id", "model_id")
#: What separates words: Unicode white space and the marks that surround values in log lines.
SEPARATORS = r"""(?U)[\s"',:;=()\[\]{}]+"""


def words_of(text: Column) -> Column:
    return F.filter(F.split(nfc(text), SEPARATORS), lambda word: word != "")


def quoted_values(lines: DataFrame, source: DataFrame, columns: Sequence[str] = IDENTIFYING_COLUMNS) -> DataFrame:
    """Per log line and identifying column: how many distinct values of the column the message quotes, if any.

    A value is quoted when its words stand in the message one after another,
    whatever separates them.  The values' words are looked up in two steps: first
    where some value could begin, by its first word and length, then by all its
    words.  So a message yields few candidates, and no line meets a value that it
    does not quote.  The first step moves single words, not whole messages, and
    the joins are merged, not broadcast: values and messages may both be many, and
    their sizes cannot be told before their texts are split.  Nothing of the
    values but their number is returned.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").cast("string").alias("value")) for name in columns])
    values = source.select(F.inline(cells)).where("value is not null").distinct().select("column_name", words_of(F.col("value")).alias("words")).where(
        F.size("words") > 0).distinct()
    beginnings = values.select(F.col("words")[0].alias("word"), F.size("words").alias("length")).distinct()
    said = lines.select("line_id", words_of(F.col("message")).alias("said"))
    places = said.select(F.col("line_id").alias("_line"), F.size("said").alias("_size"), F.posexplode("said").alias("place", "word"))
    starts = places.join(beginnings.hint("merge"), "word").where(F.col("place") + F.col("length") <= F.col("_size")).select("_line", "place", "length")
    candidates = said.hint("merge").join(starts, F.col("line_id").eqNullSafe(F.col("_line"))).select(
        "line_id", F.slice("said", F.col("place") + 1, F.col("length")).alias("words")).distinct()
    return candidates.join(values.hint("merge"), "words").groupBy("line_id", "column_name").agg(F.count(F.lit(1)).alias("quoted_value_count"))
