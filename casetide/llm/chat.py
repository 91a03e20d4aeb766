"""Format conversations as training windows within a token budget, using only DataFrame functions.

A turn is serialised as ``<turn>role<says>text</turn>`` plus a newline. In roles and texts, backslashes
are doubled and each of the three markers gets a backslash after its ``<``, so the output can be parsed.

Prefix sums of token counts split a conversation into turn-aligned spans. Each span becomes a window,
prefixed with the system turn and as much history as fits. A turn is a loss target only in its own span.

This takes one shuffle. A skewed conversation, with more than a task's share of the rows, is summed in slices.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.operators.ordered import MIN, SUM, OrderedWindow, apply_ordered

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
MARKER_TOKENS = 4


def rough_tokens(text: Column) -> Column:
    """Estimate the subword token count. A token is up to four letters, up to three digits, or any other visible character."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = rough_tokens,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as windows of at most ``budget`` tokens.

    A window repeats the system turn, if the conversation starts with one, and up to ``history_tokens``
    of the turns just before its span. Returns one row per window with:

    - ``conv_id`` and ``first_turn``, the zero-based index of the span's first turn in the conversation;
    - ``text``, its ``n_tokens``, and ``n_repeated``, the number of turns repeated before the span;
    - ``loss_spans``: zero-based ``start`` and ``length``, in code points, of the span's assistant texts;
    - ``over_budget``: turns are never truncated, so an oversized turn gets its own window.

    Every row counts as a turn, including duplicates. Null turn numbers sort last, and ties are broken by
    role, then text. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored; empty input returns an empty result.
    """
    available_tokens = budget - F.zeroifnull("system.tokens")
    history_budget = F.greatest(
        F.least(F.lit(history_tokens), F.floor(available_tokens / 2)), F.lit(0)
    )

    def to_windows(df: DataFrame, ordered_window: OrderedWindow) -> DataFrame:
        return _build_windows(
            _spans(
                _bucket_turns(
                    _with_token_offsets(df, ordered_window),
                    available_tokens,
                    history_budget,
                ),
                available_tokens,
            ),
            available_tokens,
            history_budget,
        )

    formatted = apply_ordered(
        _escape_turns(turns, count_tokens),
        ["conv_id"],
        ["turn", "role", "body"],
        to_windows,
    )
    return formatted.withColumn("over_budget", F.col("n_tokens") > budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window, adding the span's ``turns`` (``role``, ``text``) and the ``loss_text`` selected by the loss mask."""

    def parse_turn(serialised: Column) -> Column:
        role = F.substr(F.substring_index(serialised, SAYS, 1), F.lit(len(OPEN) + 1))
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(serialised, SAYS, -1)).alias("text"),
        )

    span_turns = F.filter(
        F.split("text", CLOSE),
        lambda turn, index: (index >= F.col("n_repeated")) & (turn != ""),
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.col("text").substr(span["start"] + 1, span["length"])),
    )
    return windows.withColumns(
        {
            "turns": F.transform(span_turns, parse_turn),
            "loss_text": F.array_join(targets, ""),
        }
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss text in each conversation's windows.

    Intended for auditing. Unlike formatting, it collects each conversation into one row, since partial
    SHA-256 digests cannot be merged.
    """
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        "first_turn", F.array_join(transcript, "").alias("transcript"), "loss_text"
    )
    loss_text = F.array_join("parts.loss_text", "")
    return (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join("parts.transcript", ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
        )
    )


def escape(text: Column) -> Column:
    """Escape backslashes and turn markers."""
    return F.regexp_replace(text, r"\\|<(?=/?turn>|says>)", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def _escape_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Fill nulls and return each turn with its escaped text as ``body`` and its token count as ``tokens``."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1))
    return turns.select(
        "conv_id",
        turn_number.alias("turn"),
        role.alias("role"),
        escape(text).alias("body"),
        (F.zeroifnull(count_tokens(text)) + MARKER_TOKENS).cast("long").alias("tokens"),
    )


def _apply_chat_template(role: Column, body: Column) -> Column:
    text = F.concat(F.lit(OPEN), escape(role), F.lit(SAYS), body, F.lit(CLOSE))
    return F.struct(
        text.alias("text"),
        F.when(role == "assistant", F.length(body)).alias("target_chars"),
    )


def _with_token_offsets(turns: DataFrame, ordered_window: OrderedWindow) -> DataFrame:
    """Add each turn's index, its start and end token offsets, and its conversation's system turn.

    The system turn counts against every window's budget, so it is excluded from the token offsets.
    """
    serialised = _apply_chat_template(F.col("role"), F.col("body"))
    system = F.when(F.col("role") == "system", F.struct("body", "tokens")).alias(
        "system"
    )
    turns = ordered_window.with_running(
        turns, "opening", MIN, F.struct("turn", "role", system)
    )
    for name, increment in {
        "turns": F.lit(1),
        "tokens": F.col("tokens"),
        "chars": F.length(serialised["text"]),
    }.items():
        turns = ordered_window.with_running(turns, f"{name}_so_far", SUM, increment)

    end = F.col("tokens_so_far") - F.zeroifnull("opening.system.tokens")
    return turns.select(
        "conv_id",
        "opening.system",
        (F.col("turns_so_far") - 1).alias("place"),
        (F.col("chars_so_far") - F.length(serialised["text"])).alias("chars_before"),
        F.greatest(end - F.col("tokens"), F.lit(0)).alias("start"),
        end.alias("end"),
        serialised.alias("written"),
    )


def _bucket_turns(
    turns: DataFrame, available_tokens: Column, history_budget: Column
) -> DataFrame:
    """Bucket ``turns`` by start token offset, prepending the earlier turns that may serve as each bucket's history."""
    stride = F.greatest(available_tokens - history_budget, F.lit(1))
    bucket = F.floor(F.col("start") / stride)
    in_next_history = (F.col("end") > 0) & (
        F.col("start") >= (bucket + 1) * stride - history_budget
    )
    return (
        turns.select(
            "conv_id",
            "system",
            F.explode(
                F.when(in_next_history, F.array(bucket, bucket + 1)).otherwise(
                    F.array(bucket)
                )
            ).alias("cell"),
            F.struct(
                "place", "start", "end", "chars_before", "written", bucket.alias("cell")
            ).alias("turn"),
        )
        .groupBy("conv_id", "cell")
        .agg(
            F.first("system").alias("system"),
            F.sort_array(F.collect_list("turn")).alias("turns"),
        )
    )


def _spans(buckets: DataFrame, available_tokens: Column) -> DataFrame:
    """Emit one ``span`` (first and last turn) per bucket, or two if the last turn would exceed the budget."""
    first = F.get("own", 0)
    last = F.try_element_at("own", F.lit(-1))

    def make_span(first_turn: Column, last_turn: Column) -> Column:
        turn_indexes = first_turn["place"].alias("first"), last_turn["place"].alias(
            "last"
        )
        return F.struct(
            *turn_indexes,
            first_turn["start"].alias("start"),
            last_turn["end"].alias("end"),
        )

    needs_split = (last["end"] - first["start"] > available_tokens) & (
        last["start"] > first["start"]
    )
    split_spans = F.array(
        make_span(first, F.try_element_at("own", F.lit(-2))), make_span(last, last)
    )
    return (
        buckets.withColumn(
            "own", F.filter("turns", lambda turn: turn["cell"] == F.col("cell"))
        )
        .filter(F.size("own") > 0)
        .withColumn(
            "span",
            F.explode(
                F.when(needs_split, split_spans).otherwise(
                    F.array(make_span(first, last))
                )
            ),
        )
    )


def _build_windows(
    spans: DataFrame, available_tokens: Column, history_budget: Column
) -> DataFrame:
    span = F.col("span")
    min_start = F.least(
        span["start"],
        F.greatest(span["start"] - history_budget, span["end"] - available_tokens),
    )
    repeats_system = F.col("system").isNotNull() & (span["first"] > 0)
    preamble = F.when(
        repeats_system,
        _apply_chat_template(F.lit("system"), F.col("system.body"))["text"],
    ).otherwise("")

    def is_in_window(turn: Column) -> Column:
        return (turn["start"] >= min_start) & turn["place"].between(
            repeats_system.cast("int"), span["last"]
        )

    def is_target(turn: Column) -> Column:
        return (turn["place"] >= span["first"]) & turn["written"][
            "target_chars"
        ].isNotNull()

    def make_loss_span(turn: Column) -> Column:
        length = turn["written"]["target_chars"]
        turn_offset = (
            F.length("preamble")
            + turn["chars_before"]
            - F.col("shown")[0]["chars_before"]
        )
        start = turn_offset + F.length(turn["written"]["text"]) - len(CLOSE) - length
        return F.struct(start.cast("int").alias("start"), length.alias("length"))

    return spans.withColumns(
        {"shown": F.filter("turns", is_in_window), "preamble": preamble}
    ).select(
        "conv_id",
        span["first"].alias("first_turn"),
        F.concat("preamble", F.array_join("shown.written.text", "")).alias("text"),
        (
            F.zeroifnull("system.tokens") + span["end"] - F.col("shown")[0]["start"]
        ).alias("n_tokens"),
        (repeats_system.cast("int") + span["first"] - F.col("shown")[0]["place"]).alias(
            "n_repeated"
        ),
        F.transform(F.filter("shown", is_target), make_loss_span).alias("loss_spans"),
    )
