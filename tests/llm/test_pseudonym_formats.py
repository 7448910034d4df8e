"""Formats of pseudonyms.  All numbers and addresses are made up for the test or well-known samples."""

import datetime as dt

from stormledger.llm.pseudonyms import pseudonym_key, with_pseudonyms


def replaced(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(8)
    return [(r.text, r.n) for r in with_pseudonyms(rows, "key", count="n").orderBy("i").collect()]


def test_different_days_never_share_a_pseudonym(spark):
    days = [dt.date(1990, 1, 1) + dt.timedelta(days=3 * i) for i in range(1500)]
    texts = [d.strftime(form) for d in days for form in ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y")]
    found = replaced(spark, texts)
    assert len({t for t, _ in found}) == len(set(texts))


def test_numbers_stay_valid(spark):
    socials = [f"{a:03d}-{g:02d}-{s:04d}" for a in (1, 665, 667, 899) for g in (1, 99) for s in (1, 9999)]
    found = replaced(spark, [*socials, "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "DE88 3704 0044 0532 0130 00", "666-12-3456"])
    for text, n in found[:16]:
        a, g, s = map(int, text.split("-"))
        assert n == 1 and 0 < a < 900 and a != 666 and g > 0 and s > 0
    assert len({t for t, _ in found[:16]}) == 16
    for text, old in zip((found[16][0], found[17][0]), ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"), strict=True):
        compact = text.replace(" ", "")
        assert len(text) == len(old) and text[:2] == old[:2] and text != old
        assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    assert [n for _, n in found[18:]] == [0, 0]


def test_phones_and_long_addresses(spark):
    found = replaced(spark, ["call +49 170 1234567 now", "from 2001:db8:85a3:0:0:8a2e:370:7334.", "at 2001:db8::1, 12:30:45", "std::vector 12:30 a::b"])
    assert [n for _, n in found] == [1, 1, 1, 0]
    assert found[0][0].startswith("call +49 ") and found[0][0].endswith(" now") and len(found[0][0]) == 24
    assert found[2][0].endswith(", 12:30:45")


def test_an_address_of_many_parts(spark):
    text = "x@" + "a." * 30_000 + "example"
    assert replaced(spark, [text, "1.2." * 20_000, "4111 " * 9000, None, ""])[0][1] == 1


def test_without_a_setting_every_key_is_new(spark):
    assert pseudonym_key(spark) != pseudonym_key(spark)
    spark.conf.set("spark.stormledger.pseudonymKey", "k")
    assert pseudonym_key(spark) == "k"
    spark.conf.unset("spark.stormledger.pseudonymKey")
