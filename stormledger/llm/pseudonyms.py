"""Keyed pseudonyms for personal data and secrets in texts, in the format of the original.

A Feistel network permutes all values of a format under a key.  A value gets
the same pseudonym in every document, different values get different ones,
and a card number stays a valid card number, a date a date.  Numbers are only
replaced if they are valid in their format, so other figures stay.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: What is looked for, by kind, besides card numbers.  Each pattern starts where no word or number is under way.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}(?![A-Za-z0-9])|(?i:password|passwd|secret|token|api[_-]?key) ?[=:] ?[\"']?[A-Za-z0-9+/_-]{8,})",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\d/-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "long address": r"(?<![\w:.])(?=[0-9A-Fa-f]{0,4}:)[0-9A-Fa-f:]{3,39}(?![\w:])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?<![\w+])(?:\+?\d{0,3}[ .-]?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\+\d{1,3}[ .-]?\d{1,4}(?:[ .-]?\d{2,4}){2,4})(?!\d)",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Up to 19 digits from the start of each group of digits, and one more if the last group goes on.
_DIGITS = r"(?<!\d)(?=(\d(?:[ -]?\d){12,18}\d?))"
#: How card numbers are written, also beside other numbers.
_CARD = r"^[2-6]\d{3}(?:\d*(?:[ -]\d{4,})*(?:[ -]\d{3})?|(?:[ -]\d{3}){3})$"
#: Digits that stand apart from other numbers may be a card number in any groups.
_ALONE = r"(?<!\d)(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d)"
_YEAR_FIRST = r"^(?:19|20)\d\d[ -]"
#: 400 years from this day have 189 * 773 days and repeat for ever.
_FIRST_DAY, _DAYS = "1800-01-01", (189, 773)


def _sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _permuted_number(number: str, high: int, low: int, key: str) -> str:
    """A permutation of 0 up to ``high * low``, as SQL."""
    hashed = f"cast(conv(substring(sha2(concat_ws('|', {key}, i, s.y), 256), 1, 14), 16, 10) as bigint)"
    step = f"named_struct('x', s.y, 'y', (s.x + {hashed}) % if(i % 2 = 0, {high}L, {low}L))"
    start = f"named_struct('x', cast({number} as bigint) div {low}L, 'y', cast({number} as bigint) % {low}L)"
    return f"aggregate(sequence(1, {ROUNDS}), {start}, (s, j) -> transform(array(j - 1), i -> {step})[0], s -> s.x * {low}L + s.y)"


def _permuted_text(text: str, key: str, letters: tuple[str, ...] = ("az", "AZ")) -> str:
    """A permutation of all texts that have digits and ``letters`` of either case at the same places, as SQL."""
    byte = "cast(conv(substring(h, 2 * pmod(i, 64) + 1, 2), 16, 10) as int)"
    shifted = " ".join(f"when c between '{a}' and '{z}' then char({ord(a)} + (ascii(c) - {ord(a)} + {byte}) % {ord(z) - ord(a) + 1})" for a, z in ("09", *letters))
    moved = f"array_join(transform(split(s.x, ''), (c, i) -> case {shifted} else c end), '')"
    # The hash of one half shifts the other; h is bound once a round.
    step = f"transform(array(sha2(concat_ws('|', {key}, j, s.y), 512)), h -> named_struct('x', s.y, 'y', {moved}))[0]"
    start = f"named_struct('x', left({text}, length({text}) div 2), 'y', substring({text}, length({text}) div 2 + 1))"
    return f"aggregate(sequence(1, {ROUNDS}), {start}, (s, j) -> {step}, s -> concat(s.x, s.y))"


def _card_numbers(text: str) -> str:
    """The different valid card numbers in a text, as they are written there, as SQL."""
    valid = f"c not rlike {_sql(_YEAR_FIRST)} and luhn_check(regexp_replace(c, '[^0-9]', ''))"
    # From each start, every length that ends with a group of digits is tried, short ones first.
    lengths = ", ".join(f"regexp_extract(d, {_sql(rf'^(\d(?:[ -]?\d){{{n - 1}}})(?!\d)')}, 1)" for n in range(13, 20))
    usual = f"filter(flatten(transform(starts, d -> array({lengths}))), c -> c rlike {_sql(_CARD)} and {valid})"
    alone = f"filter(regexp_extract_all({text}, {_sql(_ALONE)}, 0), c -> {valid} and not exists(u, x -> contains(c, x)))"
    found = f"transform(array({usual}), u -> array_distinct(concat(u, {alone})))[0]"
    return f"transform(array(array_distinct(regexp_extract_all({text}, {_sql(_DIGITS)}, 1))), starts -> if(size(starts) > 0, {found}, array()))[0]"


def _remainder(text: str) -> str:
    """The remainder by 97 that account numbers are checked with; letters count as 10 to 35, as SQL."""
    value = "if(c between '0' and '9', a * 10 + ascii(c) - 48, a * 100 + ascii(c) - 55)"
    return f"aggregate(split({text}, ''), 0, (a, c) -> if(c = '', a, {value} % 97))"


def _account(key: str) -> str:
    """The pseudonym of an account number with its country and new check digits, as SQL."""
    unchecked = "concat(b, left(n, 2), '00')"
    checked = f"concat(left(n, 2), lpad(98 - {_remainder(unchecked)}, 2, '0'), b)"
    new = f"transform(array({_permuted_text('substring(n, 5)', key)}), b -> {checked})[0]"
    spaced = f"if(m like '% %', regexp_replace({new}, '(.{{4}})(?=.)', '$1 '), {new})"
    valid = f"{_remainder('concat(substring(n, 5), left(n, 4))')} = 1"
    return f"transform(array(replace(m, ' ', '')), n -> if({valid}, {spaced}, m))[0]"


def _social(key: str) -> str:
    """The pseudonym of a social security number; areas 0, 666 and from 900 on, group 0 and serial 0 do not exist, as SQL."""
    area, rest = "cast(left(m, 3) as bigint)", 99 * 9999
    number = f"({area} - 1 - if({area} > 666, 1, 0)) * {rest}L + (cast(substring(m, 5, 2) as bigint) - 1) * 9999L + cast(right(m, 4) as bigint) - 1"
    written = f"format_string('%03d-%02d-%04d', v div {rest} + if(v div {rest} >= 665, 2, 1), v % {rest} div 9999 + 1, v % 9999 + 1)"
    return f"transform(array({_permuted_number(f'({number})', 898, rest, key)}), v -> {written})[0]"


def pseudonym_key(spark: SparkSession) -> str:
    """The session's key, ``spark.stormledger.pseudonymKey``.

    Who knows the key can undo the pseudonyms.  Without the setting, every
    call gives a new random key that is kept nowhere; pseudonyms then agree
    within one result, but not between runs.
    """
    return spark.conf.get("spark.stormledger.pseudonymKey", None) or secrets.token_hex(32)


def _pseudonym(key: str, cards: str) -> str:
    """The pseudonym of a match ``m``, or ``m`` itself if it is not valid, as SQL."""
    digits = "regexp_replace({}, '[^0-9]', '')"
    card = f"transform(array({_permuted_text('left(m, length(m) - 1)', key)}), b -> concat(b, filter(sequence(0, 9), k -> luhn_check(concat({digits.format('b')}, k)))[0]))[0]"
    octets = "transform(split(m, '[.]'), o -> cast(o as bigint))"
    address = f"transform(array({_permuted_number(f'aggregate({octets}, 0L, (a, o) -> a * 256 + o)', 65536, 65536, key)}), a -> concat_ws('.', a div 16777216, a div 65536 % 256, a div 256 % 256, a % 256))[0]"
    cases = []
    for shape, form in (("____-__-__", "yyyy-MM-dd"), ("__.__.____", "dd.MM.yyyy"), ("__/__/____", "dd/MM/yyyy"), ("__/__/____", "MM/dd/yyyy")):
        day = f"datediff(to_date(try_to_timestamp(m, '{form}')), date'{_FIRST_DAY}')"
        new = _permuted_number(day, *_DAYS, key)
        if form.startswith("MM"):
            # Goes on until the result, too, cannot be read with the day first.
            new = f"aggregate(sequence(1, 64), {new}, (d, t) -> if(day(date_add(date'{_FIRST_DAY}', cast(d as int))) > 12, d, {_permuted_number('d', *_DAYS, key)}))"
        moved = f"date_format(date_add(date'{_FIRST_DAY}', cast({new} as int)), '{form}')"
        cases.append(f"when m like '{shape}' and {day} between 0 and {_DAYS[0] * _DAYS[1] - 1} then {moved}")
    prefix = "regexp_extract(m, '^(AKIA|[A-Za-z_-]+ ?[=:] ?[\"\\']?)', 1)"
    secret = f"concat({prefix}, {_permuted_text(f'substring(m, length({prefix}) + 1)', key)})"
    # Eight groups of hexadecimal digits, or fewer around one gap; a digit tells them from names in program code.
    groups = "m rlike '[0-9]' and not m rlike '[0-9A-Fa-f]{5}|:::|::.*::|^:[^:]|[^:]:$' and if(contains(m, '::'), size(split(m, ':')) between 4 and 9, size(split(m, ':')) = 8)"
    country = "regexp_extract(m, '^([+][0-9]{1,3}[ .-])?', 0)"
    phone = f"concat({country}, {_permuted_text(f'substring(m, length({country}) + 1)', key)})"
    return f"""case when array_contains({cards}, m) then {card}
        when m like '%@%' then {_permuted_text('m', key)}
        when m rlike '^[A-Z]{{2}}[0-9]{{2}}[A-Z0-9 ]+$' then {_account(key)}
        when m rlike '^[0-9A-Fa-f:]*:[0-9A-Fa-f:]*$' then if({groups}, {_permuted_text('m', key, ('af', 'AF'))}, m)
        when m rlike '^[A-Za-z]' then {secret}
        when m rlike '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' then {_social(key)}
        {' '.join(cases)}
        when m rlike '^[0-9]+([.][0-9]+){{3}}$' then if(forall({octets}, o -> o < 256), {address}, m)
        when m rlike {_sql(f"^(?:{PATTERNS['phone']})$")} then {phone}
        else m end"""


def with_pseudonyms(documents: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``documents`` with pseudonyms in ``text``; ``count`` names an added column with their number.

    Text outside the matches stays as it is.  A null text stays null and counts 0.
    """
    cards, wanted, matches, new = "_cards_of_text", "_wanted_in_text", "_matches_of_text", "_new_parts"
    found = documents.withColumn(cards, F.expr(_card_numbers(f"`{text}`")))
    *others, phone = PATTERNS.values()
    before, after = "".join(f"(?:{p})|" for p in others) + r"(?<!\d)(?:", rf")(?!\d)|(?:{phone})"
    # The text's own card numbers are looked for as they are, so what stands beside them is left to the other patterns.
    found = found.withColumn(wanted, F.expr(f"if(size({cards}) > 0, concat({_sql(before)}, array_join({cards}, '|'), {_sql(after)}), {_sql(_ANY)})"))
    found = found.withColumn(matches, F.expr(f"regexp_extract_all(`{text}`, {wanted}, 0)"))
    found = found.withColumn(new, F.expr(f"transform({matches}, m -> {_pseudonym(_sql(key), cards)})"))
    between = f"split(`{text}`, {wanted}, -1)"
    joined = F.expr(f"if(size({matches}) > 0, array_join(zip_with({between}, {new}, (a, b) -> concat(a, coalesce(b, ''))), ''), `{text}`)")
    found = found.withColumn(text, joined)
    if count:
        found = found.withColumn(count, F.expr(f"cast(coalesce(size(filter(zip_with({matches}, {new}, (a, b) -> a <> b), x -> x)), 0) as bigint)"))
    return found.drop(cards, wanted, matches, new)
