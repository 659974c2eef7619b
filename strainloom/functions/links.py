"""Render lists of strain ids as HTML links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions import ColumnOrName, as_column
from strainloom.functions.text import escape_html

LINK_SEPARATOR = ", "
LABEL_START = 'target="_blank">'
LABEL_END = "</a>"


@dataclass(frozen=True)
class LinkTemplate:
    """Link rendering settings: the page URL, the attribute separator, and whether to HTML-escape ids."""

    address: str = rules.LINK_ADDRESS
    gap: str = " "
    escaped: bool = False

    def markup(self) -> tuple[str, str, str]:
        """Return the HTML fragments before, between and after the two occurrences of the id."""
        return (
            f'<a href="{self.address}?keyword=',
            f'"{self.gap}{LABEL_START}',
            LABEL_END,
        )


def render_link(strain_id: ColumnOrName, template: LinkTemplate) -> Column:
    """Render an HTML anchor that links to a catalogue search for the id."""
    label = escape_html(strain_id) if template.escaped else strain_id
    prefix, middle, suffix = map(F.lit, template.markup())
    return F.concat(prefix, label, middle, label, suffix)


def concat_peer_links(peers: ColumnOrName, template: LinkTemplate) -> Column:
    """Render an array of ids as one string of links; empty for an empty array and null for a null array."""
    return F.array_join(
        F.transform(peers, lambda peer: render_link(peer, template)), LINK_SEPARATOR
    )


def encode_link_ids(peers: ColumnOrName) -> Column:
    """HTML-escape and concatenate ids, wrapping each in angle brackets, which cannot occur in an escaped id."""
    encoded_ids = F.transform(
        peers, lambda peer: F.concat(F.lit("<"), escape_html(peer), F.lit(">"))
    )
    return F.array_join(encoded_ids, LINK_SEPARATOR)


def render_encoded_links(encoded_ids: ColumnOrName, template: LinkTemplate) -> Column:
    """Render the output of `encode_link_ids` as escaped links in a single regex pass."""
    markup = (
        part.replace("\\", "\\\\").replace("$", r"\$") for part in template.markup()
    )
    return F.regexp_replace(encoded_ids, "<([^>]*+)>", "$1".join(markup))


def extract_link_ids(links: ColumnOrName) -> Column:
    """Extract the linked ids from stored HTML, in order of appearance."""
    return F.regexp_extract_all(links, F.lit(f"(?s){LABEL_START}(.*?){LABEL_END}"), 1)


def list_items(id_list: ColumnOrName) -> Column:
    """Split a comma-separated list, dropping trailing empty items; null if no items remain."""
    return F.split(F.nullif(F.rtrim(id_list, F.lit(",")), F.lit("")), ",")


def array_remove_at(items: ColumnOrName, position: ColumnOrName) -> Column:
    """Remove the array element at a 1-based position, keeping duplicates at other positions."""
    return F.filter(items, lambda _, index: index != as_column(position) - 1)


def render_list(id_list: ColumnOrName, template: LinkTemplate) -> Column:
    """Render links for all ids in a list, returning the struct that `remove_link_at` expects."""
    if template.escaped:
        raise ValueError(
            "the lengths of escaped links do not follow from those of their ids"
        )
    markup_bytes = F.lit(len("".join([*template.markup(), LINK_SEPARATOR]).encode()))
    text = concat_peer_links(list_items(id_list), template).cast("binary")
    return F.struct(text.alias("text"), markup_bytes.alias("markup_bytes"))


def remove_link_at(rendered: Column, id_list: Column, position: Column) -> Column:
    """Remove the link at a 1-based position from a rendered list, without re-rendering the others.

    Equivalent to rendering the result of `array_remove_at`. Each link is fixed markup plus two copies of its id, so
    its byte offset can be computed from the length of the preceding ids.
    """

    def get_end_offset(count: Column) -> Column:
        prefix_bytes = F.octet_length(
            F.call_function("substring_index", id_list, F.lit(","), count)
        )
        return (
            2 * (prefix_bytes - F.greatest(count - 1, F.lit(0)))
            + count * rendered["markup_bytes"]
        )

    start = get_end_offset(position - 1)
    separator_bytes = (position > 1).cast("int") * len(LINK_SEPARATOR)
    remaining = F.overlay(
        rendered["text"],
        F.lit(b""),
        start + 1 - separator_bytes,
        get_end_offset(position) - start,
    )
    return remaining.cast("string")
