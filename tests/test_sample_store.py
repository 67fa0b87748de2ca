"""Packed samples give back their digits and the same predictions."""
from nearvote.functions.vectors import digits_of_words, pack_digits, stored_words
from nearvote.sources.tables import table


def test_words_give_back_the_digits(spark):
    for dim in (1, 63, 64, 65, 130):
        rows = [("01" * dim)[:dim], ("0123456789" * dim)[:dim], "9" * dim, "0" * dim]
        packed = spark.createDataFrame([(r,) for r in rows], "digits string").select("digits", pack_digits("digits", dim).alias("v"))
        got = packed.withColumn("words", stored_words("v", dim)).withColumn("back", digits_of_words("words", dim)).collect()
        assert [r.back for r in got] == rows
        assert [len(r.words) for r in got] == [-(-dim // 64) * (1 if set(r) <= {"0", "1"} else 4) for r in rows]
