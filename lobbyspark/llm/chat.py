"""Chat formatting: records of many layouts become canonical turns, then one templated text.

A record's layout is recognised by a hash of its nested field paths.  Each known
layout declares how its fields map to turns, so a new source needs one more
declaration and no code.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS = "array<struct<turn:bigint,role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records with the field paths ``paths`` become turns.

    ``fields`` pairs a role with the field that holds its text, in order.
    ``messages`` names a list field instead, with its role and text fields.
    ``row`` says that a record is one turn with fields turn, role and text.
    """

    name: str
    paths: str
    fields: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    row: bool = False


LAYOUTS = (
    Layout("turn_row", "OBJECT<role, text, turn>", row=True),
    Layout("prompt_completion", "OBJECT<completion, prompt>",
           (("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt_response", "OBJECT<prompt, response>",
           (("user", "prompt"), ("assistant", "response"))),
    Layout("instruction_output", "OBJECT<instruction, output>",
           (("user", "instruction"), ("assistant", "output"))),
    Layout("instruction_input_output", "OBJECT<input, instruction, output>",
           (("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("role_messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>",
           messages=("messages", "role", "content")),
    Layout("speaker_messages", "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
           messages=("conversations", "from", "value")),
)

#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Each turn reads [INST]role[/INST]text</s>.  Inside roles and texts a control
# string gets a backslash after its first character; one that already has
# backslashes there gets one more, so taking one away restores every text.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED_CONTROL = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"
TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"


def field_paths(record: Column) -> Column:
    """The nested field paths of a variant, without value types, as one text."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9, ]*\))?", "")


def _turns(record: Column, layout: Layout) -> Column:
    if layout.row:
        one = F.struct(F.try_variant_get(record, "$.turn", "bigint").alias("turn"),
                       F.try_variant_get(record, "$.role", "string").alias("role"),
                       F.try_variant_get(record, "$.text", "string").alias("text"))
        return F.array(one)
    if layout.messages:
        items, role, text = layout.messages
        # "from" and other field names may be keywords, hence the quotes.
        kind = f"array<struct<`{role}`:string,`{text}`:string>>"
        return F.transform(F.try_variant_get(record, f"$.{items}", kind), lambda m, i: F.struct(
            i.cast("bigint").alias("turn"), m[role].alias("role"), m[text].alias("text")))
    return F.array(*(F.struct(F.lit(i).cast("bigint").alias("turn"), F.lit(role).alias("role"),
                              F.try_variant_get(record, f"$.{field}", "string").alias("text"))
                     for i, (role, field) in enumerate(layout.fields)))


def canonical_turns(records: DataFrame, conv_id: str = "conv_id", record: str = "record",
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns (conv_id, layout, turn, role, text) of variant records.

    Null texts become empty.  A record whose field paths match no layout gives
    one row with null layout, turn, role and text, so it can be counted.
    """
    found = F.xxhash64(field_paths(F.col(record)))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        same = F.col("_paths") == F.xxhash64(F.lit(layout.paths))
        name = F.when(same, F.lit(layout.name)).otherwise(name)
        turns = F.when(same, _turns(F.col(record), layout).cast(TURNS)).otherwise(turns)
    roles = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return (
        records.select(F.col(conv_id).alias("conv_id"), F.col(record), found.alias("_paths"))
        .select("conv_id", name.alias("layout"), F.explode_outer(turns).alias("t"))
        .select("conv_id", "layout", "t.turn", F.coalesce(roles[F.col("t.role")], F.col("t.role")).alias("role"),
                F.when(F.col("layout").isNotNull(), F.coalesce("t.text", F.lit(""))).alias("text"))
    )


def turn_records(rows: DataFrame) -> DataFrame:
    """A table with a row for each turn as variant records; other columns are left out."""
    return rows.select("conv_id", F.to_variant_object(F.struct("role", "text", "turn")).alias("record"))


def json_records(rows: DataFrame, column: str) -> DataFrame:
    """A table with a JSON record in each row as variant records; invalid JSON gives a null record."""
    return rows.select("conv_id", F.try_parse_json(column).alias("record"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_CONTROL, "$1$2$3")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted text and the loss mask.

    ``loss`` lists the code-point ranges (start, length) that hold assistant
    texts.  Turns follow ``turn``; equal ones follow role, then text, and
    repeated rows stay.  Null ids form one conversation; null roles are empty.
    Rows of unknown layout are left out.
    """
    head = F.concat(F.lit("[INST]"), escape(F.coalesce("role", F.lit(""))), F.lit("[/INST]"))
    body = escape(F.coalesce("text", F.lit("")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        turns.where(F.col("layout").isNotNull())
        .select("conv_id", "turn", "role", "text", head.alias("head"), body.alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit("</s>")))
        .withColumn("at", F.coalesce(F.sum(F.length("piece").cast("bigint")).over(before), F.lit(0)))
    )
    span = F.struct((F.col("at") + F.length("head")).alias("start"), F.length("body").cast("bigint").alias("length"))
    return (
        parts.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
             F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss"))
        .select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss")
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Turns and trained texts read back from formatted chats: conv_id, formatted, turns, trained."""
    turns = F.arrays_zip(F.regexp_extract_all("formatted", F.lit(TURN), 1).alias("role"),
                         F.regexp_extract_all("formatted", F.lit(TURN), 2).alias("text"))
    plain = F.transform(turns, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))
    trained = F.transform("loss", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.select("conv_id", "formatted", plain.alias("turns"), trained.alias("trained"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format a table of turns and describe each chat by what its formatted text gives back.

    Per conversation: turns, the hash of all roles and texts, length and hash of
    the trained text, and length of the formatted text.
    """
    back = read_chats(format_chats(canonical_turns(turn_records(rows))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
