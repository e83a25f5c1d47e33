"""Formatting conversations as training windows of a token budget, with a loss mask that counts each answer once.

Only built-in functions run. A conversation is handled in *sections* of a bounded number of turns, so one that holds
much of the table is spread over many tasks. Sections are cut only where a window begins anyway. All other conversations
take a single shuffle.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatally.llm.expressions import excerpts, let, index_range, scan
from mediatally.operators.joins import join_null_safe
from mediatally.operators.ranking import number_rows
from mediatally.operators.trees import subtree_totals
from mediatally.schema import require_columns
from mediatally.session import lookup_side, materialize


def estimate_tokens(text: Column) -> Column:
    """About as many tokens as a subword tokenizer makes: one per four letters or digits of a word, and one per sign."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, its role, ``separator``, its text and ``closing``.

    These markers and the model's other ``reserved`` strings are control strings. Inside a role or text, a control
    string gets a backslash after its first character, and one that already has backslashes there gets one more. So
    content cannot forge a turn, escaping can be undone, and all other text is untouched.
    """

    opening: str = "<s>"
    separator: str = "<sep>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        initials = {control[:1] for control in self._controls}
        if any(
            len(control) < 2 or "\\" in control or initials & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and initials that occur nowhere else"
            )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        marks = "|".join(
            rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)" for control in self._controls
        )
        return F.regexp_replace(text, marks, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The text as it was before ``escape``."""
        marks = "|".join(
            rf"(?<=\Q{control[0]}\E\\)(?=\\*+\Q{control[1:]}\E)"
            for control in self._controls
        )
        return F.regexp_replace(text, rf"\\(?:{marks})", "")

    def render(self, role: Column, text: Column) -> Column:
        """One turn, from a role and a text that are already escaped."""
        return F.concat(
            F.lit(self.opening), role, F.lit(self.separator), text, F.lit(self.closing)
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, each with its original ``role`` and ``text``."""
        turn = F.lit(
            rf"(?s)\Q{self.opening}\E(.*?)\Q{self.separator}\E(.*?)\Q{self.closing}\E"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn, 1),
            F.regexp_extract_all(formatted, turn, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def targets(self, formatted: Column, loss_spans: Column) -> Column:
        """The original texts that lie under a loss mask."""
        return F.transform(excerpts(formatted, loss_spans), self.unescape)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved


@dataclass(frozen=True)
class WindowBudget:
    """A window holds ``max_tokens``, of which ``history_tokens`` in ``history_turns`` may repeat earlier turns.

    A turn costs what ``count_tokens`` gives for its escaped text, plus ``turn_tokens`` for its role and markers. A task
    handles about ``section_turns`` turns of a conversation at once, which changes no window.
    """

    max_tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2
    turn_tokens: int = 4
    section_turns: int = 256
    count_tokens: Callable[[Column], Column] = estimate_tokens

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns or self.turn_tokens < 1:
            raise ValueError(
                "the history must be shorter than a section, and a turn must cost a token"
            )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Cut conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``, into windows of whole turns.

    Every window starts with the conversation's opening system turn, if there is one, then repeats as much of the
    latest history as fits, and takes new turns while they fit. Nothing is cut: a turn that exceeds the budget alone
    gets a window that is marked ``over_budget``.

    The result has ``conv_id``; ``first_turn``, the position from 0 of the first new turn, which orders the windows;
    ``repeated_turns`` and ``new_turns``; the ``text``; ``loss_spans``, the new assistant texts by ``start`` and ``end``
    in code points; ``n_tokens`` and ``over_budget``.

    Every row is a turn, repeated ones too. Turns go by ``turn`` with nulls last, then by role and text. A null role or
    text is empty, and the rows without ``conv_id`` are one conversation. Other columns are ignored, and an empty table
    has no windows.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "the conversations")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    entries = turns.select(
        "conv_id",
        F.struct(F.isnull("turn").alias("last"), "turn", role, text).alias("entry"),
    )

    sections = _build_sections(entries, template, budget)
    sections = sections.withColumn(
        "turns",
        F.transform("entries", lambda entry: _format_turn(entry, template, budget)),
    )
    sections = _with_prefix_sums(sections)
    windows = F.inline(
        F.transform(
            _select_window_spans(budget), lambda span: _assemble_window(span, template)
        )
    )
    return sections.select("conv_id", windows).withColumn(
        "over_budget", F.col("n_tokens") > budget.max_tokens
    )


def _build_sections(
    entries: DataFrame, template: ChatTemplate, budget: WindowBudget
) -> DataFrame:
    """One row per section, with its ordered ``entries`` and the position ``first_turn`` at which its own ones start.

    The first ``carried`` entries belong to earlier sections. ``pinned`` is 1 if the very first is the system turn.
    """
    size = budget.section_turns
    long_ones = lookup_side(
        entries.groupBy("conv_id")
        .count()
        .filter(F.col("count") > size)
        .select("conv_id")
    )
    short = join_null_safe(entries, long_ones, ["conv_id"], "left_anti")
    short = short.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    short = short.selectExpr(
        "*",
        "int(entries[0].role = 'system') AS pinned",
        "0 AS carried",
        "0L AS first_turn",
    )
    if long_ones.isEmpty():
        return short

    long = join_null_safe(entries, long_ones, ["conv_id"], "left_semi")
    long = number_rows(long, ["conv_id"], ["entry"], "at", "size").withColumn(
        "at", F.col("at") - 1
    )
    tokens = _format_turn(F.col("entry"), template, budget)["tokens"]
    long = materialize(
        long.withColumns(
            {"is_system": F.expr("at = 0 AND entry.role = 'system'"), "tokens": tokens}
        )
    )
    needed = F.sequence(
        F.greatest(F.col("first_turn") - budget.history_turns, F.lit(0)),
        F.col("stop") - 1,
    )
    wanted = _find_section_boundaries(long, budget).withColumn(
        "at", F.explode(F.array_union(needed, F.lit([0])))
    )
    members = join_null_safe(wanted, long, ["conv_id", "at"])
    members = members.filter(
        F.col("is_system") | (F.col("at") >= F.col("first_turn") - budget.history_turns)
    )
    return short.unionByName(_collect_by_section(members, F.col("entry"), "entries"))


def _collect_by_section(members: DataFrame, value: Column, name: str) -> DataFrame:
    return members.groupBy("conv_id", "first_turn").agg(
        F.sort_array(F.collect_list(value)).alias(name),
        F.max("is_system").cast("int").alias("pinned"),
        F.count_if(F.col("at") < F.col("first_turn")).cast("int").alias("carried"),
    )


def _find_section_boundaries(numbered: DataFrame, budget: WindowBudget) -> DataFrame:
    """The ``first_turn`` and ``stop`` of the sections of long conversations, from their token counts alone.

    Where a window begins depends on all windows before it. So each stretch of turns works out, for every one of them,
    where windows from that turn on would enter a later stretch. Following these links from turn 0 gives the true cuts.
    """
    size = budget.section_turns
    at = F.col("at")
    last = F.col("size") - 1
    earliest = F.greatest(at - budget.max_tokens // budget.turn_tokens - 1, F.lit(0))
    latest = F.when(F.col("is_system"), last).otherwise(
        F.least(at + budget.history_turns, last)
    )
    shared = numbered.withColumn(
        "first_turn",
        F.explode(F.sequence(earliest - earliest % size, latest, F.lit(size))),
    )
    stretches = _with_prefix_sums(
        _collect_by_section(shared, F.struct("at", "tokens", "size"), "turns")
    )

    links = stretches.select(
        "*", F.posexplode(_next_window_starts(budget)).alias("new", "exit")
    ).filter("new >= carried")
    links = links.withColumn("stop", F.expr("first_turn + exit - carried")).selectExpr(
        "struct(conv_id, first_turn + new - carried AS at) AS turn",
        "IF(stop < turns[0].size, struct(conv_id, stop AS at), NULL) AS next",
        "bigint(first_turn + new = 0) AS opens",
        "stop",
    )
    links = materialize(links)
    reached = subtree_totals(links, "turn", "next", "opens", "opens").filter(
        "opens > 0"
    )
    return links.join(reached, "turn", "left_semi").selectExpr(
        "turn.conv_id", "turn.at AS first_turn", "stop"
    )


def _next_window_starts(budget: WindowBudget) -> Column:
    """For each turn of a stretch, the first turn beyond it at which a window begins if one begins at that turn."""
    count = F.size("turns")
    steps = F.lit(
        [
            1 << power
            for power in range(
                (budget.max_tokens // budget.turn_tokens).bit_length(), -1, -1
            )
        ]
    )

    def stop_of(new: Column) -> Column:
        def search(history: Column) -> Column:
            def further(last: Column, step: Column) -> Column:
                return F.when(
                    (last + step < count)
                    & _fits_token_budget(history, last + step, budget),
                    last + step,
                ).otherwise(last)

            return F.aggregate(steps, F.greatest(new, "pinned"), further) + 1

        return let(_history_start(new, budget), search)

    def leap(stops: Column, _: Column) -> Column:
        return F.transform(stops, lambda stop: F.coalesce(F.get(stops, stop), stop))

    stops = F.transform(
        index_range(F.least(F.col("carried") + budget.section_turns, count)), stop_of
    )
    return F.aggregate(F.lit([0] * budget.section_turns.bit_length()), stops, leap)


def _with_prefix_sums(sections: DataFrame) -> DataFrame:
    """Add the tokens ``before`` each of the ``turns``, and those of all."""
    return sections.withColumn(
        "before", F.array_prepend(scan(F.col("turns.tokens"), operator.add), 0)
    )


def _format_turn(entry: Column, template: ChatTemplate, budget: WindowBudget) -> Column:
    return let(
        template.escape(entry["text"]),
        lambda text: F.struct(
            template.render(template.escape(entry["role"]), text).alias("formatted"),
            (budget.count_tokens(text).cast("long") + budget.turn_tokens).alias(
                "tokens"
            ),
            F.when(entry["role"] == "assistant", F.length(text)).alias("target_chars"),
        ),
    )


def _select_window_spans(budget: WindowBudget) -> Column:
    """A section's windows, as the entries at which their ``history`` and ``new`` turns begin and they ``stop``."""
    pinned = F.col("pinned")
    carried = F.col("carried")
    count = F.size("turns")

    def open_at(new: Column) -> Column:
        return F.struct(_history_start(new, budget).alias("history"), new.alias("new"))

    def add_turn(opened: Column, at: Column) -> Column:
        # The system turn is never left in a window of its own.
        stays = (at == pinned) | _fits_token_budget(
            F.element_at(opened, -1)["history"], at, budget
        )
        return F.when(stays, opened).otherwise(F.array_append(opened, open_at(at)))

    def close(opened: Column) -> Column:
        stops = F.array_append(F.slice(opened["new"], 2, count), count)
        return F.zip_with(
            opened, stops, lambda span, stop: span.withField("stop", stop)
        )

    later = F.filter(index_range(count), lambda at: at > carried)
    first = F.array(open_at(carried)).cast("array<struct<history: int, new: int>>")
    return F.aggregate(later, first, add_turn, close)


def _fits_token_budget(first: Column, last: Column, budget: WindowBudget) -> Column:
    before = F.col("before")
    return (
        before[F.col("pinned")] + before[last + 1] - before[first] <= budget.max_tokens
    )


def _history_start(new: Column, budget: WindowBudget) -> Column:
    """The first turn that a window repeats if its new turns begin with this one."""
    before, pinned = F.col("before"), F.col("pinned")

    def is_affordable(at: Column) -> Column:
        return (before[new] - before[at] <= budget.history_tokens) & _fits_token_budget(
            at, new, budget
        )

    affordable = F.filter(
        F.sequence(F.greatest(new - budget.history_turns, pinned), new), is_affordable
    )
    return F.when(new < pinned, pinned).otherwise(F.coalesce(F.get(affordable, 0), new))


def _assemble_window(span: Column, template: ChatTemplate) -> Column:
    before = F.col("before")
    pinned = F.col("pinned")
    new_turns = span["stop"] - span["new"]

    def describe(turns: Column) -> Column:
        repeated_turns = F.size(turns) - new_turns

        def loss_span(turn_end: Column, at: Column) -> Column:
            end = turn_end - len(template.closing)
            chars = turns[at]["target_chars"]
            is_target = (at >= repeated_turns) & (chars > 0)
            return F.when(
                is_target, F.struct((end - chars).alias("start"), end.alias("end"))
            )

        turn_ends = scan(F.transform(turns["formatted"], F.length), operator.add)
        return F.struct(
            (F.col("first_turn") + span["new"] - F.col("carried")).alias("first_turn"),
            repeated_turns.alias("repeated_turns"),
            new_turns.alias("new_turns"),
            F.concat_ws("", turns["formatted"]).alias("text"),
            F.array_compact(F.transform(turn_ends, loss_span)).alias("loss_spans"),
            (before[pinned] + before[span["stop"]] - before[span["history"]]).alias(
                "n_tokens"
            ),
        )

    body = F.slice("turns", span["history"] + 1, span["stop"] - span["history"])
    return let(F.concat(F.slice("turns", 1, pinned), body), describe)
