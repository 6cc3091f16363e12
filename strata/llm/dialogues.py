"""Chat training examples from dialogues of several speakers.

Each speaker takes the assistant's place once: their turns are the training target, all others
are named users.  System turns are context for everybody.  Dialogues are rendered whole.  On
request, long ones are cut into sections; each begins with the system turns of those before it
and with the last turns before the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
ASSISTANT = "<|assistant|>\n"
END = "<|end|>\n"


def _harmless(text: Column) -> Column:
    """Text in which no turn mark can begin or end."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def _running_total(lengths: Column) -> Column:
    """The sum of all lengths before each one."""
    return F.transform(lengths, lambda _, i: F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0), lambda a, x: a + x))


def _repeated(said: DataFrame, section_turns: int, context_turns: int) -> DataFrame:
    """The turns that later sections repeat: all system turns and those just before a cut."""
    placed = said.where("id IS NOT NULL AND section IS NOT NULL")
    cut = placed.groupBy("id").agg(F.collect_set("section").alias("sections")).where(F.size("sections") > 1)
    later = cut.select("id", F.explode("sections").alias("later"))
    system = F.col("speaker") == SYSTEM
    near_cut = F.pmod("turn", F.lit(section_turns)) >= section_turns - context_turns
    before_cut = F.col("turn") >= F.col("later") * section_turns - context_turns
    return (
        placed.where(system | near_cut)
        .join(later, "id")
        .where((F.col("section") < F.col("later")) & (system | before_cut))
        .select("id", F.col("later").alias("section"), "turn", "speaker", "text", F.lit(False).alias("own"))
    )


def rotate_speakers(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    section_turns: int | None = None,
    context_turns: int = 16,
) -> DataFrame:
    """One row per dialogue, section and speaker: ``(<id_col>, section, speaker, text, targets)``.

    ``text`` is the rendered section; ``targets`` lists the ``[start, end)`` character spans to
    train on, which are the speaker's own words with their end marks.

    Dialogues stay whole, in section 0, so each must fit in a row.  With ``section_turns``, they
    are cut at every so many turn numbers, and a section repeats the turns of ``context_turns``
    numbers before it.  Repeated turns are never trained on again.

    Turns are ordered by number, then speaker, then text.  Rows that repeat a turn wholly count
    once.  A null text is an empty turn and a null speaker is called ``unknown``.  A turn without
    a number or a dialogue has no neighbours: it stands alone, in a negative section.  ``<|`` and
    ``|>`` inside a text or a name are parted, so that neither can end a turn.  A section of
    system turns alone gives no row, as does an empty table.
    """
    number = F.col(turn_col).cast("long")
    section = F.floor(number / section_turns).cast("long") if section_turns else F.when(number.isNotNull(), F.lit(0).cast("long"))
    said = turns.select(
        F.col(id_col).alias("id"),
        section.alias("section"),
        number.alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
        _harmless(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"),
    )
    turn = F.struct("turn", "speaker", "text", "own")
    alone = F.col("id").isNull() | F.col("section").isNull()
    own = said.withColumn("own", F.lit(True))
    sections = (
        (own.union(_repeated(said, section_turns, context_turns)) if section_turns else own)
        .withColumn("section", F.when(alone, -1 - F.shiftrightunsigned(F.xxhash64("turn", "speaker", "text"), 1)).otherwise(F.col("section")))
        .groupBy("id", "section")
        .agg(F.sort_array(F.collect_set(turn)).alias("said"))
    )
    # Rendered once as all others see it.  In its speaker's own view, a turn has another head.
    rendered = sections.select(
        "id",
        "section",
        F.transform(
            "said",
            lambda t: F.struct(
                t["speaker"].alias("speaker"),
                F.when(t["speaker"] == SYSTEM, F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user name="), _harmless(t["speaker"]), F.lit("|>\n")))
                .alias("head"),
                F.concat(t["text"], F.lit(END)).alias("body"),
                t["own"].alias("own"),
            ),
        ).alias("parts"),
    )
    placed = rendered.withColumn(
        "lengths", F.transform("parts", lambda p: F.length(p["head"]) + F.length(p["body"]))
    ).select("id", "section", "parts", _running_total(F.col("lengths")).alias("starts"))
    speaking = F.filter("parts", lambda p: p["own"] & (p["speaker"] != SYSTEM))
    speakers = F.array_distinct(F.transform(speaking, lambda p: p["speaker"]))
    each = placed.select("*", F.explode(speakers).alias("speaker"))

    def span(own: Column, earlier: Column) -> Column:
        """Where a speaker's turn lies, given how many of theirs came before it; null if repeated."""
        part = own["parts"]
        longer = F.lit(len(ASSISTANT)) - F.length(part["head"])
        start = own["starts"] + earlier * longer + len(ASSISTANT)
        return F.when(part["own"], F.struct(start.alias("start"), (start + F.length(part["body"])).alias("end")))

    return each.select(
        F.col("id").alias(id_col),
        "section",
        "speaker",
        F.array_join(
            F.transform(
                "parts",
                lambda p: F.concat(F.when(p["speaker"] == F.col("speaker"), F.lit(ASSISTANT)).otherwise(p["head"]), p["body"]),
            ),
            "",
        ).alias("text"),
        F.array_compact(
            F.transform(
                F.filter(F.arrays_zip("parts", "starts"), lambda p: p["parts"]["speaker"] == F.col("speaker")), span
            )
        ).alias("targets"),
    )
