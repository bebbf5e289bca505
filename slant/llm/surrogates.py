"""Replace personal data in texts by keyed surrogates of the same kind.

A surrogate depends on the key and the entity alone, so an entity gets the same
one wherever it occurs, and keeps its format: digits stay digits, vowels and
consonants stay so in their script and case, titles that tell the gender
remain, card numbers keep their check digit and addresses their ranges.
Entities of one format are permuted among each other, so two of them never
share a surrogate: a Feistel network over their two halves, then one step on in
each character's alphabet, then the network backwards.  No entity is its own
surrogate, as that step leaves none as it is.  All of it is built-in SQL
functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns by kind, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<![\w+])(?!(?:19|20)\d\d-\d\d-\d\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]\d{2,4}){2,4}(?!\w)",
    "name": r"(?<!\w)(?:Mrs?|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Dr|Г-жа|Г-н)\.? \p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?",
    "called": r"(?<=\b(?:[Nn]ame is|Name:|Dear|appelle|llamo|heiße|зовут) )\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?(?!\w)",
}
#: A name without a title, whatever stands before it.
_NAME = r"^\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?$"
#: Characters that stand for each other, lower case; upper case goes alike.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áàâäéèêëíìîïóòôöúùûü",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
)
ROUNDS = 4

_LETTERS = "".join(ALPHABETS)
_BEGIN = [sum(map(len, ALPHABETS[:i])) for i, x in enumerate(ALPHABETS) for _ in x]
_SIZE = [len(x) for x in ALPHABETS for _ in x]
_NEXT = "".join(x[1:] + x[0] for x in ALPHABETS)
_HEX = "0123456789abcdef"
#: Domains that belong to nobody.
_RESERVED = r"\.example\.(com|org|net)$"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def _scattered(pair: Column, turn: Callable[[Column, int, int], Column], after: Callable[[Column], Column]) -> Column:
    """``pair`` after all rounds forwards, ``after`` and all rounds backwards."""
    for step in range(ROUNDS):
        pair = _once(pair, partial(turn, step=step, way=1))
    pair = _once(pair, after)
    for step in reversed(range(ROUNDS)):
        pair = _once(pair, partial(turn, step=step, way=-1))
    return pair


def _shifted(part: Column, other: Column, key: Column, step: int, way: int) -> Column:
    """``part`` with each character moved on within its alphabet (back if ``way``
    is -1), as far as the key and the ``other`` half say."""

    def moved(c: Column, i: Column, stream: Column) -> Column:
        digit = lambda k: F.instr(F.lit(_HEX), F.substring(stream, i % 32 * 2 + k, F.lit(1))) - 1
        by = digit(1) * 16 + digit(2)
        table = lambda values, at: F.element_at(F.array(*map(F.lit, values)), at)

        def new(at: Column) -> Column:
            begin = table(_BEGIN, at)
            to = F.substring(F.lit(_LETTERS), begin + F.pmod(at - 1 - begin + by * way, table(_SIZE, at)) + 1, F.lit(1))
            return F.when(c.rlike(r"\p{Lu}"), F.upper(to)).otherwise(to)

        return _once(F.instr(F.lit(_LETTERS), F.lower(c)), lambda at: F.when(at > 0, new(at)).otherwise(c))

    stream = F.sha2(F.concat_ws("|", key, F.lit(step), F.lower(other)), 256)
    return _once(
        stream, lambda x: F.array_join(F.transform(F.split(part, ""), lambda c, i: moved(c, i, x)), "")
    )


def _permuted(text: Column, key: Column) -> Column:
    """A keyed permutation of the strings of one format."""
    half = F.floor(F.length(text) / 2).cast("int")
    pair = F.struct(
        F.substring(text, F.lit(1), half).alias("a"),
        F.substring(text, half + 1, F.length(text)).alias("b"),
    )

    def turn(p: Column, step: int, way: int) -> Column:
        # The halves take turns.
        if step % 2 == 0:
            return F.struct(_shifted(p["a"], p["b"], key, step, way).alias("a"), p["b"].alias("b"))
        return F.struct(p["a"].alias("a"), _shifted(p["b"], p["a"], key, step, way).alias("b"))

    def next_one(p: Column) -> Column:
        on = lambda half: F.translate(half, _LETTERS + _LETTERS.upper(), _NEXT + _NEXT.upper())
        return F.struct(on(p["a"]).alias("a"), on(p["b"]).alias("b"))

    return _once(_scattered(pair, turn, next_one), lambda p: F.concat(p["a"], p["b"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _filled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by others, in order."""
    place = lambda i: F.length(_digits(F.substring(form, F.lit(1), i + 1)))
    put = lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(form, ""), put), "")


def _check_digit(digits: Column) -> Column:
    """The Luhn digit that completes ``digits``."""
    twice = lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    each = F.transform(F.split(F.reverse(digits), ""), twice)
    total = F.aggregate(each, F.lit(0), lambda s, x: s + x - F.when(x > 9, 9).otherwise(0))
    return (F.lit(10) - total % 10) % 10


def _ip(text: Column, key: Column) -> Column:
    """The four numbers as two halves of 16 bits."""
    parts = F.split(text, r"\.")
    number = lambda i: parts[i].cast("int") * 256 + parts[i + 1].cast("int")

    def turn(p: Column, step: int, way: int) -> Column:
        own, other = ("a", "b") if step % 2 == 0 else ("b", "a")
        drawn = F.substring(F.sha2(F.concat_ws("|", key, F.lit(step), p[other]), 256), 1, 8)
        moved = F.pmod(p[own] + F.conv(drawn, 16, 10).cast("long") * way, F.lit(65536)).cast("int")
        return F.struct(*(x.alias(name) for name, x in sorted({own: moved, other: p[other]}.items())))

    next_one = lambda p: F.struct(p["a"].alias("a"), ((p["b"] + 1) % 65536).alias("b"))
    pair = _scattered(F.struct(number(0).alias("a"), number(2).alias("b")), turn, next_one)
    low = lambda x: F.concat_ws(".", F.floor(x / 256).cast("int"), x % 256)
    return _once(pair, lambda p: F.concat_ws(".", low(p["a"]), low(p["b"])))


def surrogate(entity: Column, key: Column) -> Column:
    """The surrogate of one entity that matches one of the patterns.

    Card numbers keep their first digit, phone numbers what stands before the
    last ten digits, reserved domains themselves; other addresses go under a
    reserved domain, so that nobody else is hit.  Names are replaced one by
    one, so a surname agrees with and without a given name or title; without a
    title they are found after phrases such as "my name is".
    """
    kind = F.lit("")
    for name in reversed(PATTERNS):
        kind = F.when(entity.rlike(_NAME if name == "called" else f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    digits = _digits(entity)
    country = F.greatest(F.length(digits) - 10, F.lit(0))

    def made(kind: Column) -> Column:
        parts = (
            F.when(kind == "name", F.slice(F.split(entity, " "), 2, 2))
            .when(kind == "called", F.split(entity, " "))
            .when(kind == "email", F.array(F.regexp_replace(entity, _RESERVED, "")))
            .when(kind == "card", F.array(F.substring(digits, F.lit(2), F.length(digits) - 2)))
            .otherwise(F.array(F.substring(digits, country + 1, F.length(digits))))
        )
        own = F.concat(key, F.when(kind == "called", "name").otherwise(kind))

        def joined(new: Column) -> Column:
            first = F.concat(F.substring(digits, 1, 1), new[0])
            # A number that fails the check fails the new one by as much.
            off = F.substring(digits, F.length(digits), F.lit(1)).cast("int") - _check_digit(
                F.substring(digits, F.lit(1), F.length(digits) - 1)
            )
            card = F.concat(first, F.pmod(_check_digit(first) + off, F.lit(10)).cast("string"))
            phone = F.concat(F.substring(digits, F.lit(1), country), new[0])
            kept = F.regexp_extract(entity, _RESERVED, 0)
            return (
                F.when(kind == "name", F.concat_ws(" ", F.substring_index(entity, " ", 1), F.array_join(new, " ")))
                .when(kind == "called", F.array_join(new, " "))
                .when(kind == "email", F.concat(new[0], F.when(kept != "", kept).otherwise(F.lit(".example"))))
                .otherwise(_once(F.when(kind == "card", card).otherwise(phone), lambda d: _filled(entity, d)))
            )

        return F.when(kind == "ip", _ip(entity, own)).otherwise(_once(F.transform(parts, lambda part: _permuted(part, own)), joined))

    return _once(kind, made)


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number ``n_replaced``.

    Null texts stay null; a column named n_replaced is replaced.  ``key`` is
    the secret that the surrogates depend on.
    """
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())
    # Without a digit, an at sign, a title or such a phrase no pattern can match.
    hint = F.col(text).rlike(r"[0-9@]|\b(?:M[rs]|Miss|Herr|Frau|Mon|Mad|Mme|Se|Sra?|Dr|Г-)|[Nn]ame|Dear|appelle|llamo|heiße|зовут")
    found = F.when(hint, F.regexp_extract_all(F.col(text), F.lit(pattern), 0)).otherwise(F.array().cast("array<string>"))
    made = F.transform("entities_found", lambda e: surrogate(e, F.lit(key)))
    between = F.split("source_text", pattern, -1)
    whole = F.array_join(F.zip_with(between, made, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    held = docs.select(F.struct("*").alias("row"), found.alias("entities_found"), F.col(text).alias("source_text"))
    whole = F.when(F.size("entities_found") > 0, whole).otherwise(F.col("source_text"))
    kept = [whole.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "n_replaced"]
    return held.select(*kept, F.coalesce(F.size("entities_found"), F.lit(0)).alias("n_replaced"))
