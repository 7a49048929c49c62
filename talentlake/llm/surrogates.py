"""Replace personal data by surrogates that keep texts readable and entities apart.

The same entity gets the same surrogate wherever it occurs, so references between texts survive.
A surrogate has its original's type and format: digits stay digits, vowels stay vowels of the same
script and case, and a name keeps its title and a final vowel, which mark gender.  Names are found
after a title; each of their parts is an entity of its own and is replaced wherever it recurs in the
document, so "Mrs. Anna Novak", "Dr. Novak" and a later "Novak" stay one person.  Surrogates follow
from a secret key.  All entities' surrogates are compared with each other and with the real
entities, and those that collide are drawn again, with added characters once a few draws failed:
short entities have fewer surrogates of their own length than a large corpus needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.session import materialize

from .expressions import let

TITLES = ("Mr|Mrs|Ms|Mx|Miss|Mister|Dr|Doctor|Prof|Professor|Sir|Dame|Herrn?|Frau|Fräulein|Monsieur|Madame|Mme|"
          "Mademoiselle|Mlle|Señorita|Señora|Señor|Srta|Sra|Sr|Signora|Signor|Господин|Госпожа|Доктор|Профессор")
#: Capitalised words that follow a title without being a name, as in "Don't Miss The Start".
NO_NAMES = ("A|An|And|Any|As|At|But|By|For|From|He|Her|Him|His|How|If|In|Is|It|My|Of|On|Or|Our|Out|She|That|The|Their|"
            "They|This|To|Was|We|What|When|Who|With|You|Your")
PARTICLES = "van|von|der|den|de|del|della|la|le|di|da|dos|du|zu|zum|zur|ter|ten|bin|ibn|al|el"
LETTER = r"[\p{L}\p{M}]"
#: One part of a name: "Anna", "O'Brien", but not the "'s" of "Novak's"; "Smith-Jones" has two.
NAME_PART = (rf"(?<!{LETTER})(?!(?:{NO_NAMES}|{TITLES})(?!{LETTER}))\p{{Lu}}(?:{LETTER}|['’]{LETTER}(?={LETTER})){LETTER}*+"
             rf"(?:['’](?!s(?!{LETTER})){LETTER}++|-(?!\p{{Lu}}){LETTER}++)*+")
#: A word of a name, after initials and particles.
NAME_WORD = rf"(?:\p{{Lu}}(?:\. ?| )|(?:{PARTICLES})[ -])*+{NAME_PART}(?:-{NAME_PART})*+"
#: Forms of personal data; earlier ones win where several would match.
FORMS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
             r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])|(?<![0-9])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9])",
    "name": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{TITLES})\.? )++{NAME_WORD}(?: {NAME_WORD}){{0,2}}",
}
ANY_FORM = "|".join(f"(?:{form})" for form in FORMS.values())
NOT_NAMES = "|".join(f"(?:{form})" for kind, form in FORMS.items() if kind != "name")
#: Characters that stand in for each other.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
           "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ", "çñß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
           "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
#: What stays as it is: a country code, a top-level domain, the final vowel of a name's part.
KEPT = {"phone": r"^\+[0-9]{1,3}(?=[ (.-])", "email": r"\.[A-Za-z]+$",
        "name": r"[aeiouаяоeиαηω]$"}

#: Draws that keep an entity's length; each later one adds a character more.
SAME_LENGTH_DRAWS = 3


def _number(*parts: Column) -> Column:
    """A number drawn from the parts, the key first."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\x1f", *parts), 256), 1, 12), 16, 10).cast("long")


def _kind(entity: Column) -> Column:
    found = F.coalesce(*(F.when(entity.rlike(f"^(?:{form})$"), name) for name, form in {**FORMS, "name": NAME_PART}.items()))
    return F.coalesce(found, F.lit("other"))


def _disguise(text: Column, seed: Column) -> Column:
    """``text`` with every character drawn anew from its class."""
    def draw(char: Column, at: Column) -> Column:
        def pick(number: Column) -> Column:
            out = None
            for letters in CLASSES:
                drawn = F.substr(F.lit(letters), (number % len(letters) + 1).cast("int"), F.lit(1))
                out = F.when(F.instr(F.lit(letters), char) > 0, drawn) if out is None else out.when(
                    F.instr(F.lit(letters), char) > 0, drawn)
            return out.otherwise(char)
        return let(_number(seed, at.cast("string")), pick)
    return F.array_join(F.transform(F.array_remove(F.split(text, ""), ""), draw), "")


def _keep(entity: Column, kept: str, seed: Column) -> Column:
    """Disguise what lies between the matches of ``kept``."""
    held = F.concat(F.regexp_extract_all(entity, F.lit(kept), F.lit(0)), F.array(F.lit("")))
    return F.array_join(F.flatten(F.zip_with(F.split(entity, kept, -1), held, lambda part, own: F.array(
        _disguise(part, F.concat_ws("\x1f", seed, part)), F.coalesce(own, F.lit(""))))), "")


def _widen(entity: Column, kind: Column, added: int) -> Column:
    """``entity`` with ``added`` more characters to draw, where its form allows them."""
    def letters(syllable: str) -> Column:
        return F.lit((syllable * added)[:added])
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), letters("на")).when(
        entity.rlike(r"\p{IsGreek}"), letters("να")).otherwise(letters("na"))
    return (F.when(kind == "email", F.concat(letters("na"), entity))
            .when(kind == "name", F.concat(F.regexp_replace(entity, r".$", ""), script, F.right(entity, F.lit(1))))
            .otherwise(F.concat(entity, F.lit("0" * added))))


def surrogate(entity: Column, kind: Column, key: str, draw: int) -> Column:
    """The surrogate of an entity at its ``draw``-th try, from 0."""
    seed = F.concat_ws("\x1f", F.lit(key), kind, entity, F.lit(str(draw)))
    if draw >= SAME_LENGTH_DRAWS:
        entity = _widen(entity, kind, draw - SAME_LENGTH_DRAWS + 1)
    octets = let(_number(seed), lambda n: F.concat_ws(".", n % 223 + 1, *(
        F.shiftright(n, bits) % 256 for bits in (8, 16, 24))))
    out = F.when(kind == "ip", octets)
    for name, kept in KEPT.items():
        out = out.when(kind == name, _keep(entity, kept, seed))
    return out.otherwise(_disguise(entity, seed))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``surrogate`` of all distinct rows of the column ``entity``.

    No two entities share a surrogate, and none is itself an entity of the table.  Of entities that
    collide, the first in a keyed order keeps its surrogate and the others try again.
    """
    entities = materialize(entities.select("entity").distinct().withColumn("kind", _kind(F.col("entity"))))
    done, waiting, draw = None, entities, 0
    while True:
        drawn = materialize(waiting.withColumn("surrogate", surrogate(F.col("entity"), F.col("kind"), key, draw)))
        taken = entities.select(F.col("entity").alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("surrogate"))
        first = drawn.groupBy("surrogate").agg(F.min("entity").alias("entity"))
        kept = materialize(first.join(taken, "surrogate", "left_anti").select("entity", "surrogate"))
        done = kept if done is None else done.union(kept)
        waiting = materialize(waiting.join(kept, "entity", "left_anti"))
        draw += 1
        if waiting.isEmpty():
            return done


def _pattern_of(found: Column) -> Column:
    """Pattern of all entities of a document in which ``found`` matched: parts of names count wherever they stand."""
    names = F.filter(found, lambda entity: entity.rlike(f"^(?:{FORMS['name']})$"))
    parts = F.array_distinct(F.flatten(F.transform(names, lambda name: F.regexp_extract_all(name, F.lit(NAME_PART), F.lit(0)))))
    return let(parts, lambda p: F.when(F.size(p) == 0, NOT_NAMES).otherwise(F.concat(
        F.lit(rf"{NOT_NAMES}|(?=\p{{Lu}})(?<!{LETTER})(?:"), F.array_join(p, "|"), F.lit(rf")(?!{LETTER})"))))


def replace_personal_data(documents: DataFrame, key: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``documents`` with surrogates in ``text``, and the same columns.

    Texts without personal data, null and empty ones stay as they are, and only the others are
    written once and shuffled.  Rows with equal id and text are treated alike.
    """
    found, mark, pattern = "_entities", "_row", "_pattern"

    def entities(pattern: Column) -> Column:
        return F.regexp_extract_all(F.col(text), pattern, F.lit(0))

    clean = documents.where(F.coalesce(~F.col(text).rlike(ANY_FORM), F.lit(True)))
    touched = materialize(documents.where(F.col(text).rlike(ANY_FORM))
                          .withColumn(pattern, _pattern_of(entities(F.lit(ANY_FORM))))
                          .withColumn(found, entities(F.col(pattern)))
                          .withColumn(mark, F.struct(F.col(id_column), F.xxhash64(text))))
    surrogates = draw_surrogates(touched.select(F.explode(found).alias("entity")), key)
    placed = (touched.select(mark, F.posexplode(found).alias("at", "entity")).join(surrogates, "entity")
              .groupBy(mark).agg(F.array_sort(F.collect_set(F.struct("at", "surrogate"))).alias("drawn")))
    pieces = F.zip_with(F.split(text, F.col(pattern), -1), F.transform("drawn", lambda d: d["surrogate"]),
                        lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    changed = touched.join(placed, mark).withColumn(text, F.array_join(pieces, "")).select(*documents.columns)
    return clean.unionByName(changed)
