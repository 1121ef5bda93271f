"""Chat conversations as training text, from a declarative template."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, which roles are learned and which role may follow which.

    ``{role}`` in ``opening`` stands for the turn's role.  Markers hold ``<|``
    and ``|>``, which ``escape`` keeps out of roles and texts.  ``turns`` maps
    a state to the roles that may come next; a role's name is the state after
    it.  A conversation may end in the states of ``ends``.
    """

    opening: str = "<|{role}|>"
    closing: str = "<|/turn|>\n"
    learned: tuple[str, ...] = ("assistant",)
    turns: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """``text`` with a backslash inside each ``<|`` and ``|>`` and before each backslash."""
    for plain, written in (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _first_wrong_turn(roles: Column, template: ChatTemplate) -> Column:
    """Runs the state machine over the roles; the index of the first turn out of order, their number if the end is."""
    moves = F.create_map(*[F.lit(x) for state, roles in template.turns.items() for role in roles
                           for x in (f"{state}\n{role}", role)])
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("seen"))

    def step(at: Column, role: Column) -> Column:
        after = F.try_element_at(moves, F.concat(at["state"], F.lit("\n"), role))
        return F.struct(after.alias("state"), (at["seen"] + after.isNotNull().cast("int")).alias("seen"))

    return F.aggregate(roles, start, step, lambda at: F.when(
        at["state"].isNull() | ~at["state"].isin(*template.ends), at["seen"]))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: its turns in order as text segments, each with a loss flag.

    Returns ``conv_id``, ``n_turns``, ``segments`` (``text``, ``loss``), whose
    texts joined are the training text, and ``wrong_turn``: the index of the
    first turn that breaks the template's order, the number of turns if only
    the end does, null for a valid conversation.  Conversations out of order
    are formatted all the same, so the caller decides about them.

    Turns with equal ``turn`` are ordered by role and text, a null ``turn``
    comes first, and a null role or text is empty.  Turns with a null
    ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    before, after = template.opening.split("{role}")
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(before), escape(t["role"]), F.lit(after)), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.closing), F.lit(False)))))
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), segments.alias("segments"),
                        _first_wrong_turn(F.col("turns.role"), template).alias("wrong_turn"))


def training_text(segments: Column) -> Column:
    """The whole formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What the loss covers, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role``, ``text``) that a training text was made of."""
    before, after = template.opening.split("{role}")
    pattern = F.lit(rf"(?s)\Q{before}\E(.*?)\Q{after}\E(.*?)\Q{template.closing}\E")
    both = F.arrays_zip(F.regexp_extract_all(formatted, pattern, F.lit(1)).alias("role"),
                        F.regexp_extract_all(formatted, pattern, F.lit(2)).alias("text"))
    return F.transform(both, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def read_back(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of each formatted conversation, taken from its training text and loss flags.

    ``turns_sha256`` covers role, line feed, text, line feed for each turn.
    """
    texts = chats.select("conv_id", training_text(F.col("segments")).alias("formatted"),
                         learned_text(F.col("segments")).alias("learned"), "wrong_turn")
    turns = texts.withColumn("turns", parse_turns(F.col("formatted"), template))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spelled, 256).alias("turns_sha256"),
                        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"), "wrong_turn")
