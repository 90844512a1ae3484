"""Render canonical chat turns as a single training text with a loss mask, and parse both back."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.llm.chat_layouts import LAYOUTS, Layout, canonical_turns
from basinscope.llm.expressions import (
    bind,
    extract_span_bytes,
    null_to_empty,
    running_totals,
    span,
)
from basinscope.llm.frames import unwrap, wrap

# Control tokens from common chat templates, which a tokenizer may treat as special anywhere in the text.
FOREIGN_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


class ChatTemplate(NamedTuple):
    """Chat template that formats each turn as `opening`, role, `separator`, text, `closing`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    each control token. Every control token in the output therefore comes from the template, and removing the
    added backslashes restores the original text.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = FOREIGN_CONTROL_TOKENS

    def escape(self, text: Column) -> Column:
        """The text without any control string. Null becomes empty."""
        control_tokens = (self.opening, self.separator, self.closing, *self.reserved)
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return F.regexp_replace(
            null_to_empty(text), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns."""

        def parse_turn(part: Column) -> Column:
            role = F.substring_index(
                F.substring_index(part, self.separator, 1), self.opening, -1
            )
            text = F.substring_index(part, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def text_under(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by the loss spans, concatenated without a separator."""
        return self.unescape(extract_span_bytes(formatted, loss_spans).cast("string"))


def gather_turns(messages: DataFrame) -> DataFrame:
    """Group messages (`conv_id`, `turn`, `role`, `text`) into a `turns` array per conversation.

    Turns are sorted by `turn`, nulls last; ties are all kept and sorted by role and text. A null role or text
    becomes an empty string, and rows with a null id form one conversation. Each conversation becomes a single
    training text, so it must fit in one row.
    """
    message = F.struct(
        F.isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    ordered = F.sort_array(F.collect_list(message))
    turns = F.transform(
        ordered,
        lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")),
    )
    return messages.groupBy("conv_id").agg(turns.alias("turns"))


def render_turns(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render each row's `turns` into `formatted` text and `loss_spans` columns, without a shuffle.

    Spans are UTF-8 byte offsets, to match a byte-level tokenizer, and cover only the texts of `trained_roles`.
    Null `turns` produce null results and an empty array produces an empty string; a null role or text is
    treated as empty. All rows are preserved. Other columns pass through unless an output column replaces them.
    """

    def build_parts(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.escape(turn["role"]),
            F.lit(template.separator),
        )
        is_trained = turn["role"].isin(list(trained_roles))
        return F.struct(
            header.alias("head"),
            template.escape(turn["text"]).alias("body"),
            is_trained.alias("trained"),
        )

    def build_loss_span(part: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.closing.encode())
        return F.when(part["trained"], span(end - F.octet_length(part["body"]), end))

    def render(parts: Column) -> Column:
        turns = F.transform(
            parts,
            lambda part: F.concat(part["head"], part["body"], F.lit(template.closing)),
        )
        end_offsets = bind(
            F.transform(turns, lambda turn: F.octet_length(turn)), running_totals
        )
        spans = F.array_compact(F.zip_with(parts, end_offsets, build_loss_span))
        return F.struct(
            F.array_join(turns, "").alias("formatted"), spans.alias("loss_spans")
        )

    rendered = wrap(chats, rendered=bind(F.transform("turns", build_parts), render))
    return unwrap(
        rendered,
        formatted=F.col("rendered.formatted"),
        loss_spans=F.col("rendered.loss_spans"),
    )


def format_chats(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Convert JSON `record` strings in any known layout to training texts via `canonical_turns` and `render_turns`."""
    return render_turns(canonical_turns(records, layouts), template, trained_roles)


def audit_formatted(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums for each `conv_id` using only its `formatted` text and `loss_spans`.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. The loss columns describe
    the unescaped text covered by the loss mask. Lengths are in code points.
    """
    formatted = F.col("formatted")
    parsed = chats.select(
        "conv_id",
        template.read_turns(formatted).alias("turns"),
        template.text_under(formatted, F.col("loss_spans")).alias("loss"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
