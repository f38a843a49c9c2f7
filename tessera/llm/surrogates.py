"""Personal data replaced by surrogates of the same type.

Detected entities are e-mail addresses, IPv4 addresses, phone numbers, payment card numbers and people named after a
title. Each gets a replacement derived from a secret key and the entity itself, so the same entity gets the same one
everywhere, however it is punctuated. Given and family names are entities of their own, so a person keeps both however
they are named, and names found after a title are also replaced where they stand without one in the same text.
Replacements keep the type's rules and look: digits stay digits in the same places,
card numbers keep a valid check digit, names keep the gender that their title tells and their script. Replacements of
different entities are compared before use, and drawn again where two agree or where one is itself in the texts.
Everything runs in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved

_FEMALE = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|госпожа|г-жа"
_MALE = "Mr|Herr|Monsieur|Sr|Señor|господин|г-н"
_KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "phone": r"(?=[+(])(?<!\d)(?:\+\d{1,3}[ -]?)?\(\d{2,4}\)[ -]?\d{3}[ -]?\d{4}(?!\d)|\+\d{1,3}(?:[ -]?\d{2,4}){2,5}(?!\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "name": rf"(?=[MFHSг])(?<!\p{{L}})(?:{_FEMALE}|{_MALE})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
_NUMBERS = "|".join(pattern for kind, pattern in _KINDS.items() if kind != "name")  # all of these hold a digit or an @
_WORD = r"(?<!\p{L})\p{Lu}\p{Ll}+"  # what a name consists of
_NAMES = ("family", "female", "male")  # kinds of name words: family names, and given names by gender

#: Names to draw from: by script and gender, then family names by script.
_GIVEN = {
    ("latin", "female"): "Alma Clara Edith Flora Greta Helena Ines Julia Karin Laura Marta Nora Olga Paula Rosa Vera",
    ("latin", "male"): "Anton Bruno Carlos David Emil Felix Hugo Ivan Jonas Karl Lukas Martin Oscar Paul Robert Victor",
    ("cyrillic", "female"): "Анна Вера Галина Дарья Елена Жанна Зоя Инна Лидия Мария Нина Ольга Раиса София Тамара Юлия",
    ("cyrillic", "male"): "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий",
}
_FAMILY = {"latin": ("Ba Be Bo Da De Do Fa Fe Ga Ha Ka Ke La Le Ma Me", "ber der len mer nar ner rel rin sel ser tal ter ven ver win zer",
                     "berg dahl feld gard holm land lund mann more sen son stein strom ton well wood"),
           "cyrillic": ("Ба Бе Бо Ва Ве Га Го Да До За Ка Ко Ла Ма Ме Но", "бер вар гор дер зар кар лен мар нар пол ран сам тар фор хар шан",
                        "баев вский дин ев енко ин кин лев лин нов ович рин ров син тин цов")}

_SAME_LENGTH = 8  # tries in which addresses and phone numbers keep their length


def _kind(value: Column) -> Column:
    """The kind of a match, tried in the order in which the joint pattern tries them; ``word`` for what may be a name."""
    kind = F.lit("word")
    for name in reversed([k for k in _KINDS if k != "name"]):
        kind = F.when(value.rlike(f"^(?:{_KINDS[name]})$"), F.lit(name)).otherwise(kind)
    return kind


def _canonical(kind: Column, value: Column) -> Column:
    """The entity without the punctuation, case and grammatical gender of one mention."""
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(value, r"\D", ""))
            .when(kind == "email", F.lower(value)).when(kind == "family", F.regexp_replace(value, "(ев|ёв|ин|ов)а$", "$1"))
            .otherwise(value))


def _number(digest: Column, place: Column | int) -> Column:
    """A number from 0 to 65535 out of a hexadecimal digest."""
    return F.conv(F.substring(digest, place, 4) if isinstance(place, int) else F.substr(digest, place, F.lit(4)), 16, 10).cast("int")


def _pick(words: str, number: Column) -> Column:
    parts = words.split()
    return F.element_at(F.split(F.lit(" ".join(parts)), " "), number % len(parts) + 1)


def _same_form(value: Column, digest: Column) -> Column:
    """``value`` with other letters and digits in the same places."""
    def change(character: Column, at: Column) -> Column:
        drawn = _number(digest, at % 60 + 1)
        return (F.when(character.rlike(r"^\d$"), (drawn % 10).cast("string"))
                .when(character.rlike("^[a-z]$"), F.char(drawn % 26 + 97))
                .when(character.rlike(r"^\p{IsCyrillic}$"), F.substr(F.lit("абвгдежзиклмнопрстуфхцчшэюя"), drawn % 27 + 1, F.lit(1)))
                .when(character.rlike(r"^\p{L}$"), F.char(drawn % 26 + 97)).otherwise(character))

    return F.array_join(F.transform(F.filter(F.split(value, ""), lambda c: c != ""), change), "")


def _with_check_digit(digits: Column) -> Column:
    """``digits`` with the last one set so that the number passes the Luhn check."""
    body = F.reverse(F.filter(F.split(F.substr(digits, F.lit(1), F.length(digits) - 1), ""), lambda c: c != ""))
    doubled = F.transform(body, lambda c, i: F.when(i % 2 == 0, F.when(c.cast("int") > 4, c.cast("int") * 2 - 9)
                                                    .otherwise(c.cast("int") * 2)).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + d)
    return F.concat(F.substr(digits, F.lit(1), F.length(digits) - 1), ((10 - total % 10) % 10).cast("string"))


def _draw(kind: Column, entity: Column, digest: Column, tries: Column) -> Column:
    """One candidate replacement for a canonical entity.

    There are more to draw from on each further try, so any number of entities get different ones: names gain a syllable,
    and addresses and phone numbers, which can be very short, gain characters after ``_SAME_LENGTH`` tries.
    """
    cyrillic = entity.rlike(r"^\p{IsCyrillic}")
    name = F.lit(None).cast("string")
    for script, (first, middle, last) in _FAMILY.items():
        start, end = _pick(first, _number(digest, 5)), _pick(last, _number(digest, 13))
        more = F.array(*(_pick(middle, _number(digest, place)) for place in (9, *range(17, 62, 4))))
        syllables = lambda n, more=more: F.array_join(F.slice(more, F.lit(1), F.least(n, F.size(more))), "")
        own = F.when(kind == "family", F.concat(start, syllables(tries + 1), end))
        for gender in ("female", "male"):
            given = _pick(_GIVEN[script, gender], _number(digest, 1))
            # A longer given name keeps the ending that tells its gender.
            own = own.when(kind == gender, F.when(tries == 0, given).otherwise(F.concat(start, syllables(tries - 1), F.lower(given))))
        name = F.when(cyrillic if script == "cyrillic" else ~cyrillic, own).otherwise(name)
    octets = F.concat_ws(".", *((_number(digest, 1 + 4 * i) % 254 + 1).cast("string") for i in range(4)))
    changed = _same_form(entity, digest)
    host = F.substring_index(entity, ".", -1)
    longer = F.substr(digest, F.lit(1), F.greatest(tries - _SAME_LENGTH, F.lit(0)))
    return (F.when(kind == "ip", octets).when(kind.isin(*_NAMES), name)
            .when(kind == "card", _with_check_digit(F.concat(F.substring(entity, 1, 1), F.substring(changed, 2, 30))))
            .when(kind == "phone", F.concat(F.substring(entity, 1, 1), F.substring(changed, 2, 30), F.translate(longer, "abcdef", "012345")))
            .otherwise(F.concat(longer, F.substr(changed, F.lit(1), F.length(entity) - F.length(host)), host)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """For each distinct (kind, entity) its ``surrogate``: no two alike, and none that is itself an entity.

    All kinds of name words count as one kind in this, since a word can be a given name here and a family name there.
    """
    space = F.when(F.col("kind").isin(*_NAMES), F.lit("name")).otherwise(F.col("kind")).alias("space")
    drawn = entities.select("kind", "entity").distinct().withColumn("tries", F.lit(0))
    while True:
        digest = F.sha2(F.concat_ws("\0", F.lit(key), "kind", "entity", F.col("tries").cast("string")), 256)
        drawn = saved(drawn.withColumn("surrogate", _draw(F.col("kind"), F.col("entity"), digest, F.col("tries"))), "surrogates")
        first = drawn.groupBy(space, "surrogate").agg(F.min(F.struct("tries", "kind", "entity")).alias("first"))
        real = drawn.select(space, F.col("entity").alias("surrogate"), F.lit(True).alias("real")).distinct()
        judged = drawn.select("*", space).join(first, ["space", "surrogate"]).join(real, ["space", "surrogate"], "left").withColumn(
            "again", (F.col("first.entity") != F.col("entity")) | (F.col("first.kind") != F.col("kind")) | F.col("real").isNotNull())
        if judged.filter("again").isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        drawn = judged.select("kind", "entity", (F.col("tries") + F.col("again").cast("int")).alias("tries"))


def _in_form_of(value: Column, surrogate: Column) -> Column:
    """``surrogate``'s digits in the places of ``value``'s, and any further ones at the end."""
    start = F.struct(F.lit("").alias("done"), F.lit(1).alias("at"))
    return F.aggregate(F.filter(F.split(value, ""), lambda c: c != ""), start, lambda s, c: F.when(
        c.rlike(r"^\d$"), F.struct(F.concat(s["done"], F.substr(surrogate, s["at"], F.lit(1))).alias("done"), (s["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(s["done"], c).alias("done"), s["at"].alias("at"))), lambda s: F.concat(s["done"], F.substr(surrogate, s["at"], F.length(surrogate))))


def _name_words(texts: DataFrame, text: Column) -> DataFrame:
    """Each word of the names that follow a title in ``texts``: ``value``, its ``kind``, ``entity``, and whether it names a woman."""
    names = F.explode(F.regexp_extract_all(text, F.lit(_KINDS["name"]), F.lit(0)))
    found = texts.select("print_a", "print_b", names.alias("name")).withColumn("words", F.split("name", " ")).withColumn("female", F.col("words")[0].rlike(rf"^(?:{_FEMALE})\.?$"))
    family = F.struct(F.element_at("words", -1).alias("value"), F.lit("family").alias("kind"))
    given = F.struct(F.col("words")[1].alias("value"), F.when(F.col("female"), F.lit("female")).otherwise("male").alias("kind"))
    each = F.explode(F.when(F.size("words") > 2, F.array(given, family)).otherwise(F.array(family)))
    return (found.select("print_a", "print_b", "female", each.alias("word")).select("print_a", "print_b", "female", "word.*").distinct()
            .withColumn("entity", _canonical(F.col("kind"), F.col("value"))))


def _name_surrogates(words: DataFrame, table: DataFrame) -> DataFrame:
    """What stands for each name word of a text (``value``) as a ``given`` and as a ``family`` name, null where it isn't one."""
    # Family names that tell a gender keep it; others take it from the title.
    ending = F.when(F.col("entity").rlike("(ев|ёв|ин|ов)$"), F.col("value") != F.col("entity")).otherwise(F.col("female"))
    gendered = F.concat("surrogate", F.when(ending & F.col("surrogate").rlike("(ев|ин|ов)$"), F.lit("а")).otherwise(""))
    return words.join(table, ["kind", "entity"]).groupBy("print_a", "print_b", "value").agg(
        F.min(F.when(F.col("kind") != "family", F.col("surrogate"))).alias("given"),
        F.min(F.when(F.col("kind") == "family", gendered)).alias("family"))


def pseudonymised(docs: DataFrame, key: str, *, text_col: str = "text", count_col: str = "n_entities") -> DataFrame:
    """``docs`` with every entity in the text replaced, and ``count_col``, the number of mentions replaced.

    Nothing else in a text changes. A null text stays null, with no mentions. Rows with equal texts get equal results;
    a column already named ``count_col`` is replaced. A given name right before a family name is one mention with it.
    """
    docs = docs.drop(count_col)
    # Columns go by number meanwhile, so that none can clash with those made here.
    names = [c for c in docs.columns if c != text_col]
    plain = docs.select(*(F.col(f"`{c}`").alias(f"column_{i}") for i, c in enumerate(names)), F.col(text_col).alias("text"))
    return _replaced(plain, key).toDF(*names, text_col, count_col)


def _replaced(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with its last column ``text`` pseudonymised and then the number of mentions."""
    text = F.col("text")
    # All kinds but names hold a digit or an @, which is quick to rule out.
    named = F.coalesce(text.rlike(_KINDS["name"]), F.lit(False))
    has = F.coalesce(text.rlike("[0-9@]") & text.rlike(_NUMBERS), F.lit(False)) | named
    # Texts are told apart by two hashes, 128 bits together, so that no id is needed and copies share their work.
    prints = [F.xxhash64(text).alias("print_a"), F.xxhash64(F.lit(1), text).alias("print_b")]
    # Only in texts with names, each capitalised word may be one.
    both = f"{_NUMBERS}|{_WORD}"
    values = F.when(named, F.regexp_extract_all(text, F.lit(both), F.lit(0))).otherwise(F.regexp_extract_all(text, F.lit(_NUMBERS), F.lit(0)))
    gaps = F.when(named, F.split(text, both, -1)).otherwise(F.split(text, _NUMBERS, -1))
    mentions = saved(docs.filter(has).select(*prints, F.posexplode(values).alias("place", "value"))
                     .distinct().withColumn("kind", _kind(F.col("value")))
                     .withColumn("entity", _canonical(F.col("kind"), F.col("value"))), "mentions")
    words = saved(_name_words(docs.filter(named).select(text, *prints), text), "names")
    table = surrogate_table(mentions.filter("kind <> 'word'").select("kind", "entity").union(words.select("kind", "entity")), key)
    other = F.when(F.col("kind").isin("phone", "card"), _in_form_of(F.col("value"), F.col("surrogate"))).otherwise(F.col("surrogate"))
    none = F.lit(None).cast("string")
    filled = (mentions.filter("kind <> 'word'").join(table, ["kind", "entity"])
              .select("print_a", "print_b", "place", "value", none.alias("given"), none.alias("family"), other.alias("other"))
              .unionByName(mentions.filter("kind = 'word'").join(_name_surrogates(words, table), ["print_a", "print_b", "value"], "left")
                           .select("print_a", "print_b", "place", "value", "given", "family", none.alias("other"))))
    fills = filled.groupBy("print_a", "print_b").agg(
        F.array_sort(F.collect_list(F.struct("place", "value", "given", "family", "other"))).alias("fills"))
    touched = docs.filter(has).select("*", *prints).join(fills, ["print_a", "print_b"]).withColumn("gaps", gaps)

    def before_family(fill: Column, at: Column) -> Column:
        """Whether a word is a given name with its family name right after it."""
        return F.coalesce(fill["given"].isNotNull() & (F.get("gaps", at + 1) == " ") & F.get("fills", at + 1)["family"].isNotNull(), F.lit(False))

    chosen = F.transform("fills", lambda fill, at: F.coalesce(
        fill["other"], F.when(before_family(fill, at), fill["given"]), fill["family"], fill["given"], fill["value"]))
    counted = F.filter("fills", lambda fill, at: F.coalesce(fill["other"], fill["family"], fill["given"]).isNotNull() & ~before_family(fill, at))
    whole = F.array_join(F.zip_with("gaps", chosen, lambda gap, fill: F.concat(gap, F.coalesce(fill, F.lit("")))), "")
    columns = docs.columns[:-1]
    return (touched.select(*columns, whole.alias("text"), F.size(counted).alias("n"))
            .unionByName(docs.filter(~has).select(*columns, text, F.lit(0).alias("n"))))
