"""Replace personal data by keyed surrogates of the same type, script and format.

Emails, phone numbers, card numbers, IP addresses, secrets and titled names are
found by pattern. Every distinct value of the corpus gets one surrogate, so
mentions of one person stay linked across documents, and no two values share one:
clashes are found by grouping the surrogates, and the later value tries again.
Built from SQL expressions alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.operators.relational import materialize

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: A capitalised word; an apostrophe or hyphen counts inside it, but not the ending of "Anna's".
_WORD = r"\p{Lu}(?:[\p{L}\p{M}]|['’-](?!s\b)(?=\p{L}))++"
#: The same anywhere in a text, with the next such word, if it follows, as group 1.
_NAME = rf"(?<![\p{{L}}\p{{M}}\p{{N}}]){_WORD}(?=\s*+({_WORD}|))"
FEMALE = r"(?:Mrs|Ms|Miss|Madam|Frau|Señora|Señorita|Sra|Madame|Mme|Mlle|Signora|Госпожа|госпожа|г-жа|Κυρία|κυρία)"
MALE = r"(?:Mr|Sir|Herrn?|Señor|Sr|Monsieur|Signor|Господин|господин|г-н|Κύριος|κύριος)"
#: What leads a match and stays: a title, the name of a secret, a country code.
LEAD = (
    rf"^(?:{FEMALE}\.?\s|{MALE}\.?\s|(?i:password|passwd|secret|token|api[_-]?key)\s{{0,3}}[=:]\s{{0,3}}[\"']?|\+\d{{1,3}}(?=[ .(-]))"
)
#: Patterns by kind, in the order in which they are tried. Repetitions are bounded or never
#: give back what they took, so that time stays linear.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": r"(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"'<>,;]{6,}+"
    r"|\b(?:[0-9a-f]{32,}+\b|AKIA[0-9A-Z]{16}\b|gh[pousr]_\w{30,}+|sk-[\w-]{20,}+)",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "female": rf"\b{FEMALE}\.?\s{_WORD}(?: {_WORD})?",
    "male": rf"\b{MALE}\.?\s{_WORD}(?: {_WORD})?",
}
ANY = "|".join(KINDS.values())

#: First names for surrogates, by gender and script.
FIRST_NAMES = {
    "female": {
        "latin": "Alice Beth Clara Diana Ella Fiona Grace Helen Irene Julia Laura Maria Nora Olivia Rose Vera",
        "cyrillic": "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Лидия Мария Нина Ольга Полина Раиса Софья Тамара",
        "greek": "Άννα Βασιλική Δήμητρα Ελένη Ζωή Ιωάννα Κατερίνα Μαρία",
    },
    "male": {
        "latin": "Adam Brian Carl David Eric Frank George Henry Ivan James Louis Martin Oscar Peter Simon Victor",
        "cyrillic": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Леонид Максим Николай Олег Павел Роман Сергей Фёдор",
        "greek": "Αλέξης Γιώργος Δημήτρης Ηλίας Κώστας Μάριος Νίκος Πέτρος",
    },
}
#: Consonants and vowels of made-up surnames, by script.
SOUNDS = {
    "latin": ("bdfghklmnprstvwz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрстфхш", "аеиоу"),
    "greek": ("βγδζθκλμνπρστφχψ", "αειου"),
}


def _stream(key: str, *parts: Column) -> Column:
    """A keyed text of 64 hexadecimal digits."""
    return F.sha2(F.concat_ws("\n", F.lit(key), *(p.cast("string") for p in parts)), 256)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _pick(stream: Column, place: Column, size: int | Column) -> Column:
    """The number below ``size`` that the stream gives for a place, counted from 0."""
    return F.conv(F.substring(stream, place * 2 + 1, 2), 16, 10).cast("int") % size


def _same_format(value: Column, stream: Column, letters: int = 26) -> Column:
    """Each digit becomes a digit, each letter a letter of its case and script; other signs stay.

    Every 32 characters have a stream of their own, so that time stays linear in the length.
    """

    def other(sign: Column, place: Column, stream: Column) -> Column:
        def one_of(alphabet: str) -> Column:
            return F.substring(F.lit(alphabet), _pick(stream, place, len(alphabet)) + 1, F.lit(1))

        result = F.when(sign.between("0", "9"), one_of("0123456789"))
        result = result.when(sign.between("a", "z"), one_of("abcdefghijklmnopqrstuvwxyz"[:letters]))
        result = result.when(sign.between("A", "Z"), one_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"[:letters]))
        result = result.when(sign.rlike(r"\p{IsCyrillic}"), one_of("бвгдзклмнпрстфхш"))
        result = result.when(sign.rlike(r"\p{IsGreek}"), one_of("βγδζθκλμνπρστφχψ"))
        return result.when(sign.rlike(r"\p{L}"), one_of("àáâäèéêëìíîïòóôöùúûü")).otherwise(sign)

    def change(piece: Column, own: Column) -> Column:
        return F.array_join(F.transform(F.split(piece, ""), lambda sign, place: other(sign, place, own)), "")

    def all_pieces(first: Column) -> Column:
        pieces = F.regexp_extract_all(value, F.lit("(?s).{1,32}"), F.lit(0))
        own = lambda number: F.sha2(F.concat_ws("\n", first, number.cast("string")), 256)
        return F.array_join(F.transform(pieces, lambda piece, i: _once(own(i), lambda s: change(piece, s))), "")

    return _once(stream, all_pieces)


def _check_sum(value: Column) -> Column:
    """The Luhn sum of the digits: every second one from the right counts double."""
    digits = F.split(F.reverse(F.regexp_replace(value, r"\D", "")), "")
    worth = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
    )
    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda total, d: total + d)


def _by_script(value: Column, make: Callable[[str], Column]) -> Column:
    cyrillic, greek = value.rlike(r"\p{IsCyrillic}"), value.rlike(r"\p{IsGreek}")
    return F.when(cyrillic, make("cyrillic")).when(greek, make("greek")).otherwise(make("latin"))


def _surname(value: Column, stream: Column, attempt: Column) -> Column:
    """A made-up surname of the same script, longer at each attempt, so that there are always some left."""

    def in_script(script: str) -> Column:
        syllable = lambda i: F.concat(
            *[
                F.substring(F.lit(s), _pick(stream, i * 2 + k, len(s)) + 1, F.lit(1))
                for k, s in enumerate(SOUNDS[script])
            ]
        )
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), F.least(attempt + 2, F.lit(15))), syllable), ""))

    return _by_script(value, in_script)


def _first_name(value: Column, gender: str, key: str, attempt: Column) -> Column:
    """A first name of the same gender and script; each attempt joins one more name, so that there are always some left."""
    stream = _stream(key, F.lit(gender), attempt, value)

    def in_script(script: str) -> Column:
        names = FIRST_NAMES[gender][script].split()
        one = lambda i: F.element_at(F.array(*map(F.lit, names)), _pick(stream, i, len(names)) + 1)
        return F.array_join(F.transform(F.sequence(F.lit(0), F.least(attempt, F.lit(31))), one), "-")

    return _by_script(value, in_script)


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The surrogate that a value gets at an attempt; without the key it tells nothing about the value."""
    stream = _stream(key, kind, attempt, value)
    plain = _same_format(value, stream)
    local = F.substring_index(value, "@", 1)
    email = F.concat(_same_format(local, stream), F.lit("@m"), F.substring(stream, 50, 6), F.lit(".example.com"))
    octets = [(_pick(stream, F.lit(i), 254) + 1).cast("string") for i in range(4)]
    # The last digit makes the check sum as right or wrong as it was.
    last = F.pmod(F.right(plain, F.lit(1)).cast("int") - _check_sum(plain) + _check_sum(value), F.lit(10))
    card = F.concat(F.substring(plain, F.lit(1), F.length(plain) - 1), last.cast("string"))
    secret = F.when(value.rlike("^[0-9a-f]+$"), _same_format(value, stream, letters=6)).otherwise(plain)
    return (
        F.when(kind == "email", email)
        .when(kind == "address", F.concat_ws(".", *octets))
        .when(kind == "card", card)
        .when(kind == "secret", secret)
        .when(kind == "surname", _surname(value, stream, attempt))
        .otherwise(plain)
    )


def _without_clashes(values: DataFrame, make: Callable[[Column], Column]) -> DataFrame:
    """Add the ``surrogate`` that ``make`` gives at the first attempt without a clash.

    No two values of a kind share a surrogate, and none is a value of the
    corpus. Of clashing values the one with fewer attempts, then the lesser,
    keeps its surrogate; the others try again until no clash is left.
    """
    named = values.withColumn("attempt", F.lit(0))
    real = values.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    claim = Window.partitionBy("kind", "surrogate").orderBy("attempt", "value")
    while True:
        tried = named.withColumn("surrogate", make(F.col("attempt")))
        clash = (F.row_number().over(claim) > 1) | F.coalesce("real", F.lit(False))
        tried = materialize(tried.join(real, ["kind", "surrogate"], "left").withColumn("clash", clash).drop("real"))
        if tried.where("clash").isEmpty():
            return tried.select("kind", "value", "surrogate")
        named = tried.select(*values.columns, (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def assign(values: DataFrame, key: str) -> DataFrame:
    """One ``surrogate`` for each distinct ``kind`` and ``value``, none of them shared or real.

    Each surname has one surrogate, whoever bears it. First names are chosen
    for each full name, and only they change where two full names would clash.
    """
    values = materialize(values.select("kind", "value").distinct())
    person, surname = F.col("kind").isin("female", "male"), F.substring_index("value", " ", -1)
    people = values.where(person).withColumn("surname", surname)
    alone = values.where(~person).union(people.select(F.lit("surname"), "surname").distinct())
    alone = _without_clashes(alone, lambda attempt: surrogate(F.col("kind"), F.col("value"), key, attempt))
    family = alone.where("kind = 'surname'").select(F.col("value").alias("surname"), F.col("surrogate").alias("family"))
    people = materialize(people.join(family, "surname").select("kind", "value", "family"))
    full = F.col("value").contains(" ")

    def full_name(attempt: Column) -> Column:
        first = F.substring_index("value", " ", 1)
        female, male = (_first_name(first, gender, key, attempt) for gender in ("female", "male"))
        return F.concat_ws(" ", F.when(F.col("kind") == "female", female).otherwise(male), "family")

    bare = people.where(~full).select("kind", "value", F.col("family").alias("surrogate"))
    return alone.where("kind <> 'surname'").union(bare).union(_without_clashes(people.where(full), full_name))


def _found(text: Column) -> Column:
    """The matches in a text: what leads each, its kind, and the value to replace."""
    def describe(match: Column) -> Column:
        kind = F.coalesce(*[F.when(match.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in KINDS.items()], F.lit("secret"))
        lead = F.regexp_extract(match, LEAD, 0)
        return F.struct(lead.alias("lead"), kind.alias("kind"), F.substring(match, F.length(lead) + 1, F.length(match)).alias("value"))

    return F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), describe)


def _name_words(surrogate: str = "surrogate", value: str = "value") -> Column:
    """The words that a person's name is known by in a text, each with its surrogate: the first name before its surname, and the surname."""
    pair = lambda word, other: F.struct(word.alias("word"), other.alias("other"))
    surname = pair(F.substring_index(value, " ", -1), F.substring_index(surrogate, " ", -1))
    first = pair(F.col(value), F.substring_index(surrogate, " ", 1))
    return F.when(F.col("kind").isin("female", "male"), F.array(first, surname))


def _rename(piece: Column, words: Column, others: Column) -> Column:
    """A piece of text with the known full names and surnames replaced, and their number."""
    known = lambda name: F.get(others, F.array_position(words, name) - 1)
    before_surname = lambda word, after: known(F.concat(word, F.lit(" "), after))
    found, after = (F.regexp_extract_all(piece, F.lit(_NAME), F.lit(group)) for group in (0, 1))
    changed = F.zip_with(found, after, lambda w, a: F.coalesce(before_surname(w, a), known(w), w))
    ends = F.zip_with(found, after, lambda w, a: (before_surname(w, a).isNull() & known(w).isNotNull()).cast("int"))
    woven = F.zip_with(F.split(piece, _NAME, -1), changed, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    count = F.aggregate(ends, F.lit(0), lambda total, n: total + n)
    return F.struct(F.array_join(woven, "").alias("text"), count.alias("n"))


def replace_personal_data(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal data in every text; adds ``n_replaced``, the number of mentions.

    People named with a title are also replaced where the same text repeats
    their full name or surname without it; a first name alone stays.
    A null text stays null and one without personal data stays as it is.
    Repeated rows and other columns are kept. The same key gives the same
    surrogates for the same corpus.
    """
    documents = documents.drop("n_replaced")
    named = documents.withColumn("_text_key", F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))))
    mentions = named.select("_text_key", F.explode(F.array_distinct(_found(F.col(text)))).alias("of"))
    mentions = materialize(mentions.select("_text_key", "of.kind", "of.value").distinct())
    chosen = mentions.join(assign(mentions, key), ["kind", "value"])
    entry = F.struct(F.concat_ws("\n", "kind", "value"), "surrogate")
    # Written first, so that the join can split a text that a large part of the rows repeat.
    known = F.array_sort(F.array_distinct(F.flatten(F.collect_list(_name_words()))))
    tables = chosen.groupBy("_text_key").agg(F.map_from_entries(F.collect_list(entry)).alias("_table"), known.alias("_known"))
    tables = materialize(tables.select("_text_key", "_table", F.col("_known.word").alias("_words"), F.col("_known.other").alias("_others")))

    joined = named.join(tables, "_text_key", "left")
    table, mentioned = F.col("_table"), _found(F.col(text))
    replaced = F.transform(
        mentioned, lambda m: F.concat(m["lead"], F.element_at(table, F.concat_ws("\n", m["kind"], m["value"])))
    )
    # What stands between the matches is one piece more than there are matches.
    pieces, named_again = F.split(text, ANY, -1), F.size("_words") > 0
    renamed = F.transform(pieces, lambda piece: _rename(piece, F.col("_words"), F.col("_others")))
    between = F.when(named_again, renamed["text"]).otherwise(pieces)
    woven = F.zip_with(between, replaced, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    again = F.when(named_again, F.aggregate(renamed["n"], F.lit(0), lambda total, n: total + n)).otherwise(0)
    changed = F.when(table.isNull(), F.col(text)).otherwise(F.array_join(woven, ""))
    count = F.when(table.isNull(), 0).otherwise(F.size(mentioned) + again).cast("long")
    columns = [changed.alias(c) if c == text else joined[c] for c in documents.columns]
    return joined.select(*columns, count.alias("n_replaced"))
