"""Format conversations as training text with a loss mask, using native Spark expressions.

Consecutive turns with the same role are merged into one message, with a separator tag between them::

    <turn role="user">Hello<more/>Are you there?</turn>
    <turn role="assistant">Yes.</turn>

``&`` and ``<`` are escaped as entities in text and roles, and ``"`` is also escaped in roles. This
prevents tag injection and lets every turn be parsed back losslessly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from beatbook.llm.columns import let, text_of
from beatbook.operators.ordered import Next, OrderedWindow, Previous, SumBefore
from beatbook.operators.skew import Lookup
from beatbook.sources.workspace import checkpoint

SEGMENT_BYTES = 1024 * 1024

_OPEN = '<turn role="'
_AFTER_ROLE = '">'
_MORE = "<more/>"
_CLOSE = "</turn>\n"
_TEXT_ENTITIES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ENTITIES = (*_TEXT_ENTITIES, ('"', "&quot;"))

# Fixed overhead added to each turn's size. It also bounds the number of turns per segment.
_BYTES_PER_TURN = 1024


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into ``conv_id, segment, text, loss_spans`` rows.

    Each conversation produces one row. One that exceeds `segment_bytes` is instead split at turn boundaries
    into segments that concatenate to the same text. Loss spans give the ``start`` and ``end`` of each
    `loss_role` turn's text, as code point offsets within the segment.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Null turn
    numbers sort first, ties are broken by role and then text, and duplicate rows are kept as separate turns.
    Other columns are ignored. A single turn is never split, and empty input returns no rows.
    """
    normalized = turns.select(
        "conv_id", "turn", text_of("role").alias("role"), text_of().alias("text")
    )
    segments = _segment_turns(normalized, segment_bytes).withColumn(
        "messages", _merge_consecutive_turns(col("turns"))
    )
    rendered = segments.select(
        "conv_id", "segment", _render_fragments(loss_role).alias("pieces")
    )
    text = array_join(col("pieces.text"), "")
    return rendered.select(
        "conv_id",
        "segment",
        text.alias("text"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Return each conversation's full ``text``, parsed ``turns``, and the ``loss_text`` within its loss spans.

    Intended for validating output: it collects each conversation into one row, which training never needs.
    """
    loss_texts = transform(
        "loss_spans",
        lambda span: substring("text", span["start"] + 1, span["end"] - span["start"]),
    )
    segment = struct(
        "segment",
        "text",
        _unescape(array_join(loss_texts, ""), _TEXT_ENTITIES).alias("loss_text"),
    )
    conversations = (
        formatted.groupBy("conv_id")
        .agg(sort_array(collect_list(segment)).alias("parts"))
        .selectExpr(
            "conv_id",
            "array_join(parts.text, '') AS text",
            "array_join(parts.loss_text, '') AS loss_text",
        )
    )
    return conversations.withColumn("turns", parse_turns(col("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of the `parse_conversations` output, for validation against the source."""
    plain_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parse_conversations(formatted).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(plain_turns, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into each turn's ``role`` and ``text``, splitting merged turns."""

    def parse_message(header_and_body: Column) -> Column:
        role = _unescape(
            substr(header_and_body[0], lit(len(_OPEN) + 1)), _ROLE_ENTITIES
        ).alias("role")
        texts = split(header_and_body[1], _MORE)
        return transform(
            texts,
            lambda part: struct(role, _unescape(part, _TEXT_ENTITIES).alias("text")),
        )

    messages = array_remove(split(text, _CLOSE), "")
    return flatten(
        transform(
            messages, lambda message: let(split(message, _AFTER_ROLE, 2), parse_message)
        )
    )


def _segment_turns(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Group sorted ``turns`` into segments, with the roles immediately before and after each segment."""
    size_expr = f"octet_length(role) + octet_length(text) + {_BYTES_PER_TURN}L"
    sizes = turns.groupBy(expr("struct(conv_id) AS key")).agg(
        expr(f"sum({size_expr}) AS size")
    )
    oversized = Lookup(sizes.where(f"size > {segment_bytes}").select("key"), ["key"])
    keyed = turns.withColumn("key", struct("conv_id"))
    sorted_turns = expr("sort_array(collect_list(struct(turn, role, text))) AS turns")

    within_limit = turns if oversized.is_empty() else oversized.join(keyed, "left_anti")
    null_roles = ("string(NULL) AS role_before", "string(NULL) AS role_after")
    unsegmented = (
        within_limit.groupBy("conv_id")
        .agg(sorted_turns)
        .selectExpr("*", "0L AS segment", *null_roles)
    )
    if oversized.is_empty():
        return unsegmented

    # The row ID breaks ties between duplicates; checkpointing keeps it stable across task retries.
    with_ids = checkpoint(
        oversized.join(keyed, "left_semi")
        .drop("key")
        .withColumn("n", monotonically_increasing_id())
    )
    windowed = OrderedWindow.per_key(
        with_ids, ["conv_id"], ["turn", "role", "text", "n"], copies_harmless=True
    )
    windowed = windowed.add(
        offset=SumBefore(size_expr), previous=Previous("role"), next=Next("role")
    ).rows()
    adjacent_roles = (
        expr("min_by(previous, offset) AS role_before"),
        expr("max_by(next, offset) AS role_after"),
    )
    segmented = windowed.groupBy(
        "conv_id", expr(f"offset div {segment_bytes} AS segment")
    ).agg(sorted_turns, *adjacent_roles)
    return unsegmented.unionByName(segmented)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages with ``role`` and ``texts`` fields."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        extended_message = last.withField(
            "texts", array_append(last["texts"], turn["text"])
        )
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged = array_append(
            F.slice(messages, 1, size(messages) - 1), extended_message
        )
        return when(last["role"] == turn["role"], merged).otherwise(
            array_append(messages, new_message)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _render_fragments(loss_role: str) -> Column:
    """Render a segment's ``messages`` as an ordered array of tags and escaped texts, each with a ``loss`` flag."""

    def make_fragment(text: Column, loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    def render_message(message: Column, index: Column) -> Column:
        role = message["role"]
        continues_previous = (index == 0) & (role == col("role_before"))
        continues_in_next = (index == size("messages") - 1) & (
            role == col("role_after")
        )
        opening_tag = concat(
            lit(_OPEN), _escape(role, _ROLE_ENTITIES), lit(_AFTER_ROLE)
        )

        def render_turn(text: Column, turn_index: Column) -> Column:
            tag = when((turn_index > 0) | continues_previous, _MORE).otherwise(
                opening_tag
            )
            return array(
                make_fragment(tag),
                make_fragment(_escape(text, _TEXT_ENTITIES), role == loss_role),
            )

        closing_tag = make_fragment(when(continues_in_next, "").otherwise(_CLOSE))
        return array_append(
            flatten(transform(message["texts"], render_turn)), closing_tag
        )

    return flatten(transform("messages", render_message))


def _loss_spans(fragments: Column) -> Column:
    def add_fragment(acc: Column, fragment: Column) -> Column:
        end = acc["end"] + length(fragment["text"])
        with_span = array_append(
            acc["spans"], struct(acc["end"].alias("start"), end.alias("end"))
        )
        return struct(
            end.alias("end"),
            when(fragment["loss"], with_span).otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        fragments, struct(lit(0).alias("end"), empty_spans.alias("spans")), add_fragment
    )["spans"]


def _escape(text: Column, entities: tuple) -> Column:
    for character, entity in entities:
        text = replace(text, lit(character), lit(entity))
    return text


def _unescape(text: Column, entities: tuple) -> Column:
    for character, entity in reversed(entities):
        text = replace(text, lit(entity), lit(character))
    return text
