"""Turning chat records of many layouts into one training format, with built-in functions only.

A record's schema fingerprint is a hash of its nested field paths. It selects a declared layout, which
says where the turns are. Turns are then written in a template together with a loss mask.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.binding import let

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FieldMapping:
    """One turn of a fixed role: the texts at these paths, a blank line apart. If all are null there is none."""

    role: str
    paths: tuple[str, ...]

    def leaves(self) -> set[str]:
        """The field paths that this part reads."""
        return set(self.paths)

    def turns(self, record: Column) -> Column:
        """This part's turns in a parsed record."""
        texts = F.array_compact(
            F.array(*(_get_variant_string(record, path) for path in self.paths))
        )
        turn = _build_turn(
            F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
        )
        return F.array_compact(F.array(F.when(F.size(texts) > 0, turn)))


@dataclass(frozen=True)
class MessageMapping:
    """A turn for each element of the array at ``path``. ``roles`` renames the roles that are not canonical."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def leaves(self) -> set[str]:
        """The field paths that this part reads."""
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        """This part's turns in a parsed record."""

        def turn(message: Column) -> Column:
            role = _get_variant_string(message, self.role)
            renamed = [
                F.when(role == theirs, ours) for theirs, ours in self.roles.items()
            ]
            return _build_turn(
                F.coalesce(*renamed, role), _get_variant_string(message, self.text)
            )

        messages = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.coalesce(F.transform(messages, turn), F.array().cast(_TURNS_SCHEMA))


@dataclass(frozen=True)
class Layout:
    """Where a kind of record has its turns, in order, and which of those paths it may lack."""

    name: str
    parts: tuple[FieldMapping | MessageMapping, ...]
    optional: tuple[str, ...] = ()

    def leaves(self) -> set[str]:
        """The field paths that this layout reads."""
        return set().union(*(part.leaves() for part in self.parts))

    def shapes(self) -> Iterator[frozenset[str]]:
        """Each set of those paths that a record of this layout can have."""
        for count in range(len(self.optional) + 1):
            yield from (
                frozenset(self.leaves() - set(absent))
                for absent in combinations(self.optional, count)
            )


_SYSTEM_MAPPING = FieldMapping("system", ("system",))
LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_MAPPING, MessageMapping("messages", "role", "content")),
        ("system",),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_MAPPING,
            MessageMapping(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
        ("system",),
    ),
    Layout("dialog", (MessageMapping("dialog.turns", "speaker", "utterance.text"),)),
    Layout(
        "completion",
        (
            _SYSTEM_MAPPING,
            FieldMapping("user", ("prompt",)),
            FieldMapping("assistant", ("completion",)),
        ),
        ("system",),
    ),
    Layout(
        "response",
        (
            _SYSTEM_MAPPING,
            FieldMapping("user", ("prompt",)),
            FieldMapping("assistant", ("response",)),
        ),
        ("system",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_MAPPING,
            FieldMapping("user", ("instruction", "input")),
            FieldMapping("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, its role, ``separator``, its text, ``end`` and a line break.

    Inside a role or a text a backslash is doubled, and one is put after the first character of anything
    that could be taken for a control string. So no text can end its turn or begin another.
    """

    start: str = "### "
    separator: str = ": "
    end: str = "</turn>"

    def __post_init__(self):
        controls = (self.start, self.separator, self.end)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs at least two characters, and no backslash"
            )
        if any(control[0] in control[1:] for control in controls[1:]):
            raise ValueError(
                "the separator and the end must not repeat their first character"
            )

    def header(self, role: Column) -> Column:
        """What is written before a turn's text."""
        role = _escape_text(role, [self.start, self.end, self.separator])
        return F.concat(F.lit(self.start), role, F.lit(self.separator))

    def body(self, text: Column) -> Column:
        """A turn's text as it is written."""
        return _escape_text(text, [self.start, self.end])

    def parse(self, formatted: Column) -> Column:
        """The turns that were written as this text."""

        def turn(written: Column) -> Column:
            halves = F.split(
                F.substr(written, F.lit(len(self.start) + 1)),
                re.escape(self.separator),
                2,
            )
            return let(
                halves,
                lambda both: _build_turn(
                    unescape_text(both[0]), unescape_text(both[1])
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end) + "\n"), ""), turn
        )


def extract_field_paths(record: Column, depth: int) -> Column:
    """The distinct paths to the leaves of a variant, such as ``messages[].role``, followed ``depth`` steps down."""

    def node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def children(parent: Column) -> Column:
        def member(entry: Column) -> Column:
            name = F.regexp_replace(entry["key"], r"[.\[]", r"\\$0")
            return node(F.concat(parent["path"], F.lit("."), name), entry["value"])

        members = F.map_entries(
            F.try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        elements = F.try_variant_get(parent["value"], "$", "array<variant>")
        return F.coalesce(
            F.transform(members, member),
            F.transform(
                elements,
                lambda element: node(F.concat(parent["path"], F.lit("[]")), element),
            ),
            F.array(parent),
        )

    root = F.array(node(F.lit(""), record)).cast(
        "array<struct<path: string, value: variant>>"
    )
    levels = F.sequence(F.lit(1), F.lit(depth))
    leaves = F.aggregate(
        levels, root, lambda nodes, _: F.flatten(F.transform(nodes, children))
    )
    return F.transform(
        F.array_distinct(leaves["path"]), lambda path: F.substr(path, F.lit(2))
    )


def to_canonical_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """The records, JSON texts in ``column``, with their ``schema_fingerprint``, ``layout`` and ``turns``.

    Only paths that some layout reads count towards the fingerprint, so neither the order of fields nor
    extra ones matter. A record that is null, is not JSON or fits no layout stays, with null for its layout
    and turns. A null role or text of a message is empty. Every row comes back once, without a shuffle.
    """
    shapes = [shape for layout in layouts for shape in layout.shapes()]
    if len(set(shapes)) < len(shapes):
        raise ValueError("two layouts have the same field paths")
    known = sorted(set().union(*shapes))
    depth = max(len(re.findall(r"\.|\[]", path)) for path in known) + 1

    def convert(record: Column) -> Column:
        def by_layout(fingerprint: Column) -> Column:
            choices = [
                F.when(
                    fingerprint.isin(
                        *(
                            _fingerprint_schema(F.lit(list(shape)))
                            for shape in layout.shapes()
                        )
                    ),
                    F.struct(
                        F.lit(layout.name).alias("layout"),
                        F.concat(*(part.turns(record) for part in layout.parts)).alias(
                            "turns"
                        ),
                    ),
                )
                for layout in layouts
            ]
            return F.struct(
                fingerprint.alias("fingerprint"), F.coalesce(*choices).alias("as")
            )

        return let(
            _fingerprint_schema(
                F.array_intersect(extract_field_paths(record, depth), F.lit(known))
            ),
            by_layout,
        )

    converted = records.withColumn("turns", let(F.try_parse_json(column), convert))
    found = F.col("turns")
    return converted.withColumns(
        {
            "schema_fingerprint": found["fingerprint"],
            "layout": found["as"]["layout"],
            "turns": found["as"]["turns"],
        }
    )


def aggregate_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` from the rows ``(conv_id, turn, role, text)``; a conversation must fit in a row.

    Turns are in order of ``turn`` with nulls last, then of role and text. Repeated rows are repeated
    turns, a null role or text is empty, and the rows without a ``conv_id`` are one conversation.
    """
    ordered = F.struct(
        F.isnull("turn"),
        "turn",
        _build_turn(F.col("role"), F.col("text")).alias("content"),
    )
    return rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(ordered))["content"].alias("turns")
    )


def wrap_single_turns(rows: DataFrame) -> DataFrame:
    """The rows, each with its own ``role`` and ``text`` as its only ``turns``; a null role or text is empty.

    This is for conversations that are too large to gather. Nothing is shuffled, and what :func:`format_turns`
    writes for a conversation's rows is, one after the other, what it writes for the whole conversation.
    """
    return rows.withColumn("turns", F.array(_build_turn(F.col("role"), F.col("text"))))


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """The conversations with their ``turns`` written as ``formatted``, and its ``loss_mask``.

    The mask has a digit for each code point: 1 for the texts of the ``loss_roles``, otherwise 0. No turns
    give empty texts, and null turns give nulls.
    """
    closing = template.end + "\n"

    def written(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        digit = F.when(role.isin(*loss_roles), "1").otherwise("0")
        return F.struct(
            template.header(role).alias("header"),
            template.body(text).alias("body"),
            digit.alias("digit"),
        )

    def text(turn: Column) -> Column:
        return F.concat(turn["header"], turn["body"], F.lit(closing))

    def mask(turn: Column) -> Column:
        header = F.repeat(F.lit("0"), F.length(turn["header"]))
        body = F.repeat(turn["digit"], F.length(turn["body"]))
        return F.concat(header, body, F.lit("0" * len(closing)))

    escaped = conversations.withColumn("formatted", F.transform("turns", written))
    joined = {"formatted": text, "loss_mask": mask}
    return escaped.withColumns(
        {
            name: F.array_join(F.transform("formatted", of), "")
            for name, of in joined.items()
        }
    )


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All that lies under a loss mask, without its escapes."""

    def under(digits: Column) -> Column:
        return F.filter(
            F.split(formatted, ""),
            lambda _, at: F.substring(digits, at + 1, 1) == F.lit(b"1"),
        )

    return unescape_text(F.array_join(let(loss_mask.cast("binary"), under), ""))


def unescape_text(text: Column) -> Column:
    """A role or text as it was before a template wrote it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_text(text: Column, controls: Sequence[str]) -> Column:
    openings = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})" for control in controls
    )
    return F.regexp_replace(text, rf"\\|{openings}", r"$0\\")


def _fingerprint_schema(paths: Column) -> Column:
    return F.xxhash64(F.sort_array(paths))


def _get_variant_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
