"""Rearranges texts for fill-in-the-middle training: the model sees both sides before it writes the middle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A unit is a word with the white space before it, or the white space that ends a text.
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
#: What stands before the prefix, the suffix and the middle of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The order of the parts by form; $1, $2 and $3 stand for prefix, middle and suffix.
ORDERS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def unit_count(text: Column) -> Column:
    """The number of units of a text; null for a null text."""
    return F.regexp_count(text, F.lit(UNIT)).cast("long")


def can_move(text: Column) -> Column:
    """Whether a text can be rearranged and restored: it isn't empty and holds none of the three marks."""
    return (text != "") & ~(text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE))


def rearranged(text: Column, form: Column, first: Column, second: Column) -> Column:
    """The text with its middle, the units after ``first`` up to ``second``, moved to the end.

    ``form`` is ``psm`` or ``spm``; with any other value the text stays as it is. The row's
    pattern takes the counted units possessively, so one match without going back
    gives all three parts, whatever the length of the text.
    """
    unit = f"(?:{UNIT})"
    pattern = F.format_string(rf"(?s)\A({unit}{{%d}}+)({unit}{{%d}}+)(.*)", first, second - first)
    order = F.when(form == "psm", F.lit(ORDERS["psm"])).otherwise(F.lit(ORDERS["spm"]))
    return F.when(form.isin(*ORDERS), F.regexp_replace(text, pattern, order)).otherwise(text)


def restored(output: Column, form: Column) -> Column:
    """The original text of :func:`rearranged`."""
    psm = F.regexp_replace(output, F.lit(rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)"), F.lit("$1$3$2"))
    spm = F.regexp_replace(output, F.lit(rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)"), F.lit("$2$3$1"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle(documents: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Rearranges ``share`` per cent of the texts, of these ``suffix_first`` per cent with the suffix before the prefix.

    The cuts and the form come from a hash of seed and doc_id, so reruns agree. Returns
    doc_id, text, n (its units), form (``plain``, ``psm`` or ``spm``), output, and the code
    points of prefix and middle, null if plain: a row for each input row.

    A null text counts as empty. Empty texts and those that hold one of the marks stay
    plain. Repeated rows give equal results, and so do rows without doc_id if their
    texts are equal. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(digest, i * 8 + 1, F.lit(8)), 16, 10).cast("long"))
    counted = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "text", unit_count(F.col("text")).alias("n"), draws.alias("draw"))
    cuts = F.array_sort(F.transform(F.slice("draw", 1, 2), lambda h: h % (F.col("n") + 1)))
    form = F.when(~can_move(F.col("text")) | (F.col("draw")[2] % 100 >= share), "plain").when(F.col("draw")[3] % 100 < suffix_first, "spm").otherwise("psm")
    drawn = counted.select("doc_id", "text", "n", cuts.alias("cuts"), form.alias("form"))
    moved = drawn.select("doc_id", "text", "n", "form", rearranged(F.col("text"), F.col("form"), F.col("cuts")[0], F.col("cuts")[1]).alias("output"))
    at = {mark: F.instr("output", mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
    # The prefix ends where the next mark begins.
    after_prefix = F.when(F.col("form") == "psm", at[SUFFIX]).when(F.col("form") == "spm", at[MIDDLE])
    middle = F.when(F.col("form") != "plain", F.char_length("output") - at[MIDDLE] - len(MIDDLE) + 1)
    return moved.select(
        "doc_id", "text", "n", "form", "output",
        (after_prefix - at[PREFIX] - len(PREFIX)).cast("long").alias("prefix_chars"), middle.cast("long").alias("middle_chars"),
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    moved = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
