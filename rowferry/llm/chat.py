"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>`` plus a newline. Images,
audio and documents are replaced by placeholders and listed as attachments in the same order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import collect_ordered, integer_divide
from rowferry.operators.joins import lookup_join
from rowferry.operators.numbering import number_rows, sum_before
from rowferry.storage import store

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"

# Prefix sums over a long conversation are computed in slices of 2 ** _SLICE_BITS turns.
_SLICE_BITS = 12

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def content_part(kind: str, **fields: Column) -> Column:
    """Build a text, image, audio or document part struct. Omitted fields are null."""
    values = {"type": F.lit(kind), **fields}
    typed = (
        values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return F.struct(*typed)


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` followed by ``|``, a backslash or the end of the text.

    Concatenated escaped texts can then never contain ``<|``, the prefix of every special token.
    """
    return F.regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape`` for a single text or a concatenation of escaped texts."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


class PartVisitor(ABC):
    """Maps each type of content part to a column expression."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type. A null or unknown type is text unless it has a ``uri``."""
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .when(
                ~part["type"].eqNullSafe("text") & part["uri"].isNotNull(),
                self.other(part),
            )
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a text part, which has ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit an image part, which has ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit an audio part, which has ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a document part, which has ``uri`` and ``pages``."""

    @abstractmethod
    def other(self, part: Column) -> Column:
        """Visit a part of any other type that has a ``uri``, such as a video."""


@dataclass(frozen=True)
class PlaceholderVisitor(PartVisitor):
    """Flattens a part to ``text`` and an ``attachment`` that includes its expanded token count.

    A missing, non-positive or non-finite size counts as one patch, token or page. An attachment
    of an unknown type keeps its type and position, and counts as one token.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return self._flat(escape(F.coalesce(part["text"], F.lit(""))), F.lit(None))

    def image(self, part: Column) -> Column:
        n_cols, n_rows = (
            self._units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._placeholder("image", part, n_cols * n_rows)

    def audio(self, part: Column) -> Column:
        n_tokens = self._units(part["seconds"] * self.tokens_per_second)
        return self._placeholder("audio", part, n_tokens)

    def document(self, part: Column) -> Column:
        n_tokens = self._units(part["pages"]) * self.tokens_per_page
        return self._placeholder("document", part, n_tokens)

    def other(self, part: Column) -> Column:
        return self._placeholder("attachment", part, F.lit(1).cast("bigint"))

    def _placeholder(self, kind: str, part: Column, n_tokens: Column) -> Column:
        attachment = F.struct(
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            n_tokens.alias("n_tokens"),
        )
        return self._flat(F.lit(f"<|{kind}|>"), attachment)

    @staticmethod
    def _flat(text: Column, attachment: Column) -> Column:
        return F.struct(text.alias("text"), attachment.alias("attachment"))

    @staticmethod
    def _units(amount: Column) -> Column:
        return F.when((amount > 0) & (amount < 1 << 31), F.ceil(amount)).otherwise(1)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PlaceholderVisitor(),
    *,
    trained_role: str = "assistant",
    page_turns: int = 256,
    page_bytes: int = 4 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``content_part``.

    Returns one row per ``conv_id`` and ``page``, with the page count in ``n_pages``. A page holds
    at most ``page_turns`` turns and less than ``page_bytes`` of content excluding its last turn, so
    long conversations are formatted in parallel. Turns are never split, regardless of length. Each
    page has ``n_turns``, ``text``, ``loss_spans`` (zero-based ``start`` and ``end`` code point
    offsets of the ``trained_role`` content), ``attachments`` and ``attachment_tokens``.

    Turns are sorted by number (nulls last), then by role and content; duplicate rows are kept. A
    null role, part or text is treated as empty. Rows with a null id form one conversation. Other
    columns are ignored, and empty input produces no pages.
    """
    if min(page_turns, page_bytes) < 1:
        raise ValueError("page_turns and page_bytes must be positive")
    paged = _paginate(_flatten_parts(turns, visitor), page_turns, page_bytes)
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    text = F.concat(header, "content", F.lit(TURN_END))
    page_keys = ["conversation", "page", "n_pages"]
    page_window = Window.partitionBy(*page_keys).orderBy(*_turn_order())
    end_offset = F.sum(F.length(text)).over(
        page_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    loss_end = F.col("end") - len(TURN_END)
    loss_span = F.struct(
        (loss_end - F.length("content")).alias("start"), loss_end.alias("end")
    )
    turn = F.struct(
        text.alias("text"),
        F.when(F.col("role") == trained_role, loss_span).alias("loss"),
        "attachments",
    )
    pages = (
        paged.withColumn("end", end_offset)
        .groupBy(*page_keys)
        .agg(collect_ordered(turn, "end").alias("turns"))
    )
    attachments = F.flatten("turns.attachments")
    zero = F.lit(0).cast("bigint")
    return pages.select(
        "conversation.conv_id",
        "page",
        "n_pages",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join("turns.text", "").alias("text"),
        F.array_compact("turns.loss").alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments["n_tokens"], zero, lambda acc, x: acc + x).alias(
            "attachment_tokens"
        ),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        role, content = (
            unescape(F.substring_index(turn, ROLE_END, side)) for side in (1, -1)
        )
        return F.struct(role.alias("role"), content.alias("text"))

    bodies = F.regexp_extract_all(
        text, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")
    )
    return F.transform(bodies, parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by the loss mask, without separators."""

    def extract_span(span: Column) -> Column:
        return F.substr(text, span["start"] + 1, span["end"] - span["start"])

    return unescape(F.array_join(F.transform(loss_spans, extract_span), ""))


def _flatten_parts(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    # Wrap the id in a struct to make the join key null-safe.
    flattened = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.transform("parts", visitor.visit), F.array()).alias("flat"),
    )
    content = F.array_join("flat.text", "")
    attachments = F.array_compact("flat.attachment")
    return flattened.withColumns({"content": content, "attachments": attachments}).drop(
        "flat"
    )


def _turn_order() -> list[Column | str]:
    return [F.col("turn").asc_nulls_last(), "role", "content", "attachments"]


def _paginate(turns: DataFrame, page_turns: int, page_bytes: int) -> DataFrame:
    """Add ``page`` and ``n_pages``. Only long conversations need row numbering.

    A turn's weight is its share of the turn or byte limit, whichever is larger, capped at one page.
    """
    page_capacity = page_turns * page_bytes
    byte_weight = F.octet_length("content").cast("bigint") * page_turns
    weight = F.least(F.greatest(byte_weight, F.lit(page_bytes)), F.lit(page_capacity))
    sizes = turns.groupBy("conversation").agg(F.sum(weight).alias("fill"))
    long_conversations = store(
        sizes.filter(F.col("fill") > page_capacity).select("conversation")
    )
    single_page = {"page": F.lit(0).cast("bigint"), "n_pages": F.lit(1).cast("bigint")}
    if long_conversations.isEmpty():
        return turns.withColumns(single_page)

    short_conv_turns, long_conv_turns = (
        lookup_join(
            turns, long_conversations, ["conversation"], ["turn", "content"], how
        )
        for how in ("left_anti", "left_semi")
    )
    numbered = number_rows(long_conv_turns, ["conversation", *_turn_order()])
    with_offsets = sum_before(
        numbered, ["conversation"], "row_no", weight, "page", _SLICE_BITS
    )
    paged = store(
        with_offsets.withColumn("page", integer_divide(F.col("page"), page_capacity))
    )
    page_counts = paged.groupBy("conversation").agg(
        (F.max("page") + 1).alias("n_pages")
    )
    paged = lookup_join(paged, store(page_counts), ["conversation"], ["row_no"])
    return short_conv_turns.withColumns(single_page).unionByName(paged.drop("row_no"))
