"""Checks of the supplier master: the record in force at a date, mistyped GSTINs and similar names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.parsing import WHITESPACE_CHARS
from procurelens.operators import cleaning

# The characters of a GSTIN in the order of their values, 0 to 35.
GSTIN_CHARACTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE_CHARS) + r"!-/:-@\[-`{-~]+"
RECORD_COLUMNS = ["vendor_name", "category", "state", "city", "gstin", "gstin_valid", "payment_terms_days"]


def vendor_record_at_invoice(invoices: DataFrame, vendor_records: DataFrame) -> DataFrame:
    """Every cleaned invoice with the supplier record in force on its date: the latest landed by the end of that day.

    Records of a supplier become periods, at most one per landing day, so an invoice meets one row at most. The join is on the
    supplier alone besides the period; adaptive execution broadcasts the periods or splits a supplier with very many invoices.
    """
    record = F.struct("landed_at", "source_file", "source_line", *cleaning.VENDOR_COLUMNS[1:-1])
    daily = vendor_records.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id", F.to_date("landed_at").alias("since")).agg(F.max(record).alias("r"))
    until = F.lead("since").over(Window.partitionBy("vendor_id").orderBy("since"))
    periods = daily.withColumn("until", until).select(
        *cleaning.vendor_columns(lambda c: F.col(c) if c == "vendor_id" else F.col(f"r.{c}")), F.col("r.landed_at").alias("record_landed_at"), "since", "until"
    ).select(F.col("vendor_id").alias("_supplier"), *RECORD_COLUMNS, "record_landed_at", "since", "until")
    held = (F.col("invoice_date") >= F.col("since")) & (F.col("until").isNull() | (F.col("invoice_date") < F.col("until")))
    dated = invoices.select("invoice_id", "vendor_id", "invoice_date")
    return dated.join(periods, (F.col("vendor_id") == F.col("_supplier")) & held, "left").select(*dated.columns, *RECORD_COLUMNS, "record_landed_at")


def expected_check_character(gstin: Column) -> Column:
    """The 15th character that the first 14 of a well-formed GSTIN demand.

    Values are weighted 1 and 2 in turn; the quotient and remainder of each product by 36 are summed, and the check
    character raises the sum to a multiple of 36.
    """
    total = F.lit(0)
    for place in range(14):
        product = (F.instr(F.lit(GSTIN_CHARACTERS), F.substring(gstin, place + 1, 1)) - 1) * (1 + place % 2)
        total = total + F.floor(product / 36) + product % 36
    return F.substring(F.lit(GSTIN_CHARACTERS), ((F.lit(36) - total % 36) % 36 + 1).cast("int"), F.lit(1))


def gstin_check_character(vendors: DataFrame) -> DataFrame:
    """Every cleaned supplier's GSTIN with the check character it should have, and whether it has it."""
    expected = F.when(F.col("gstin_valid"), expected_check_character(F.col("gstin")))
    return vendors.select("vendor_id", "gstin", "gstin_valid", expected.alias("expected_character")).withColumn(
        "check_ok", F.coalesce(F.col("gstin_valid") & (F.col("expected_character") == F.substring("gstin", 15, 1)), F.lit(False)))


def name_words(name: Column) -> Column:
    """The distinct words of a name: lower-cased, between white space and ASCII punctuation."""
    return F.array_distinct(F.filter(F.split(F.lower(name), _BETWEEN_WORDS), lambda w: w != ""))


def similar_vendor_names(vendors: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Pairs of supplier names whose words are alike, and names that several suppliers have.

    Similarity is the share of common words among all words of both names. Names are compared by their set of words, once per
    set. Two sets can only reach the threshold if they share one of their few rarest words, so each set is looked up by those
    alone, and a word that very many names have brings no names together.
    """
    names = vendors.filter(F.col("vendor_name").isNotNull()).groupBy("vendor_name").agg(F.count(F.lit(1)).alias("suppliers"))
    names = names.withColumn("words", F.array_sort(name_words(F.col("vendor_name"))))
    sets = names.filter(F.size("words") > 0).select("words").distinct()
    usual = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = sets.select("words", F.explode("words").alias("word")).join(usual, "word").groupBy("words").agg(
        F.sort_array(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    size = F.size("words")
    needed = F.ceil(size * F.lit(threshold) - F.lit(1e-9)).cast("int")
    rare = ranked.select("words", F.slice("ranked.word", F.lit(1), size - F.greatest(needed, F.lit(1)) + 1).alias("rare"))
    keyed = rare.withColumn("word", F.explode("rare"))
    a, b = (keyed.select("word", F.col("words").alias(f"words_{x}"), F.col("rare").alias(f"rare_{x}")) for x in "ab")
    common, both = F.size(F.array_intersect("words_a", "words_b")), F.size(F.array_union("words_a", "words_b"))
    first_shared = F.array_intersect("rare_a", "rare_b")[0] == F.col("word")
    alike = a.join(b, "word").filter((F.col("words_a") < F.col("words_b")) & first_shared).select(
        "words_a", "words_b", (common / both).alias("similarity")).filter(F.col("similarity") >= threshold)
    alike = alike.unionByName(sets.select(F.col("words").alias("words_a"), F.col("words").alias("words_b"), F.lit(1.0).alias("similarity")))
    one, other = (names.select(F.col("words").alias(f"words_{x}"), F.col("vendor_name").alias(f"name_{x}"), F.col("suppliers").alias(f"suppliers_{x}"))
                  for x in "ab")
    pairs = alike.join(one, "words_a").join(other, "words_b")
    pairs = pairs.filter((F.col("words_a") != F.col("words_b")) | (F.col("name_a") < F.col("name_b")))
    swap = F.col("name_a") > F.col("name_b")

    def side(of: str, x: str, y: str) -> Column:
        return F.when(swap, F.col(f"{of}_{y}")).otherwise(F.col(f"{of}_{x}")).alias(f"{of}_{x}")

    repeated = names.filter("suppliers > 1").select(
        F.col("vendor_name").alias("name_a"), F.col("vendor_name").alias("name_b"), F.lit(1.0).alias("similarity"),
        F.col("suppliers").alias("suppliers_a"), F.col("suppliers").alias("suppliers_b"))
    return pairs.select(side("name", "a", "b"), side("name", "b", "a"), "similarity", side("suppliers", "a", "b"), side("suppliers", "b", "a")).unionByName(repeated)
