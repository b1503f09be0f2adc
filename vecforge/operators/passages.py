"""Cut long texts into overlapping passages that quote the original text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecforge.functions.text import is_absent

_WORD = r"[ \t\r\n]*+[^ \t\r\n]++"


def split_passages(df: DataFrame, text: str, words: int = 200, step: int = 150) -> DataFrame:
    """One row per passage of ``words`` words, each starting ``step`` words after the one before.

    Adds ``passage`` (from 0), ``start_char`` (code points before its first word)
    and ``passage_text``, the text from its first word to its last with nothing
    changed inside; drops ``text``. The last passage is the first to reach the last
    word and may be shorter. Absent texts and texts without words give no rows.

    A text is cut into blocks of ``step`` words; a passage is a block with the first
    words of the next, so no word list is built. That needs words / 2 <= step <= words.
    """
    if not words <= 2 * step <= 2 * words:
        raise ValueError("step must lie between half of words and words")
    overlap = words - step
    block, head = rf"(?:{_WORD}){{1,{step}}}+", rf"^(?:{_WORD}){{1,{max(overlap, 1)}}}+"
    found = df.where(~is_absent(text)).withColumn("__blocks", F.regexp_extract_all(text, F.lit(block), F.lit(0))).drop(text)
    starts = F.aggregate(
        "__blocks", F.array(F.lit(0).cast("long")), lambda done, b: F.array_append(done, F.element_at(done, -1) + F.length(b))
    )
    # Each block's first words, which the passage before it also covers.
    heads = F.transform("__blocks", lambda b: F.regexp_extract(b, head, 0) if overlap else F.lit(""))
    found = found.withColumns({"__starts": starts, "__heads": heads})
    rows = found.select("*", F.posexplode("__blocks").alias("passage", "__block"))
    at = F.col("passage")
    # The passage before has reached the last word if it covers all of the last block.
    rows = rows.where((at == 0) | (at + 1 < F.size("__blocks")) | (F.get("__heads", at) != F.col("__block")))
    whole = F.concat("__block", F.coalesce(F.get("__heads", at + 1), F.lit("")))
    quoted = F.ltrim(whole, F.lit(" \t\r\n"))
    start = F.get("__starts", at) + F.length(whole) - F.length(quoted)
    return rows.withColumns({"start_char": start.cast("long"), "passage_text": quoted}).drop("__blocks", "__block", "__starts", "__heads")
