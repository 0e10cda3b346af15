"""Training examples from conversations: one for each assistant turn.

An example shows all turns up to and including one assistant turn; only that reply's text is
under the loss mask. Turns are written as ``<|im_start|>role``, a line feed, the text,
``<|im_end|>`` and a line feed. Inside roles and texts ``<|`` becomes ``<\\|``, and what already
looks like that gets one more backslash, so no text can end its turn and every text can be
read back. Turns after the last reply stand in one more example without a loss mask.

Turns are ordered by number (null first), then role and text; repeated rows are turns of their
own. A null role or text is empty. Other columns are ignored. Examples of one conversation
grow with the square of its turns, which lies in the format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|im_end|>\n"
TURN_START = "<|im_start|>"
REPLY_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role is one line: a line feed in it is written as ``<|n|>`` after escaping."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def examples(turns: DataFrame) -> DataFrame:
    """``conv_id, position, text, loss_start, loss_length`` from rows of ``conv_id, turn, role, text``.

    ``position`` counts the turns in the example; the loss mask is given in characters of
    ``text``, from 0, and is null in an example without a reply to learn.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(TURN_START), _escape_role(t["role"]), F.lit("\n"))
        return F.struct((t["role"] == REPLY_ROLE).alias("is_reply"), F.concat(head, escape(t["text"]), F.lit(TURN_END)).alias("text"), F.length(escape(t["text"])).alias("length"))

    conversations = conversations.select("conv_id", F.transform("turns", written).alias("turns"))
    last = F.size("turns")
    ends = F.filter(
        F.sequence(F.lit(1), last),
        lambda k: (k == last) | F.element_at("turns", k)["is_reply"],
    )
    exploded = conversations.select("conv_id", "turns", F.explode(ends).alias("position"))
    target = F.element_at("turns", F.col("position"))
    text = F.array_join(F.transform(F.slice("turns", 1, F.col("position")), lambda t: t["text"]), "")
    rows = exploded.select("conv_id", "position", text.alias("text"), target.alias("target"))
    length = F.when(F.col("target.is_reply"), F.col("target.length"))
    start = F.length("text") - len(TURN_END) - length
    return rows.select("conv_id", "position", "text", start.alias("loss_start"), length.alias("loss_length"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and loss text of each conversation, taken from its examples alone.

    Returns ``conv_id, turns`` (array of role and text), ``loss_text`` and ``formatted_chars``.
    """
    loss = F.struct("position", F.expr("substring(text, loss_start + 1, loss_length)").alias("text"))
    whole = formatted.groupBy("conv_id").agg(
        F.max_by("text", "position").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("loss_length").isNotNull(), loss))).alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    pieces = F.split("text", r"<\|im_end\|>\n")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(TURN_START) + 1), F.length(piece))
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    loss_text = F.array_join(F.transform("losses", lambda x: unescape(x["text"])), "")
    return whole.select("conv_id", F.transform(pieces, turn).alias("turns"), loss_text.alias("loss_text"), "formatted_chars")


def digest(conversations: DataFrame) -> DataFrame:
    """Format conversations and return what can be read back from the examples, as counts and checksums."""
    found = read_back(examples(conversations))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
