"""Schema for the typed content parts of a chat message, and visitors that build a column expression per part type."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each part populates only the fields relevant to its type. `tokens` is its token count, if already known.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
    "tokens": "int",
}
PARTS_SCHEMA = f"array<struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in PART_FIELDS.items())}>>"


def text_to_parts(text: Column) -> Column:
    """Wrap a plain-text message in an array containing a single text part."""
    values = {"type": F.lit("text"), "text": text}
    fields = (
        values.get(name, F.lit(None)).cast(sql_type).alias(name)
        for name, sql_type in PART_FIELDS.items()
    )
    return F.array(F.struct(*fields))


def parse_json_parts(content: Column) -> Column:
    """Parse message content as a JSON array of typed parts, falling back to plain text for anything else."""
    parts = F.from_json(content, PARTS_SCHEMA)
    is_typed = (F.size(parts) > 0) & F.forall(
        parts, lambda part: part["type"].isNotNull()
    )
    return F.when(content.rlike(r"^\s*\[") & is_typed, parts).otherwise(
        text_to_parts(content)
    )


class PartVisitor(ABC):
    """Base visitor for content parts. A null type is treated as text, and an unknown type as a document."""

    def visit(self, part: Column) -> Column:
        """Build an expression that dispatches on the part's type."""
        return (
            F.when(part["type"].isNull() | (part["type"] == "text"), self.text(part))
            .when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Return the expression for a text part."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Return the expression for an image part."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Return the expression for an audio part."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Return the expression for a file attachment."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens each part to a struct of its `kind`, its `text` or `uri`, and its size in model `tokens`.

    An attachment with a missing or invalid size counts as one tile, second or page.
    """

    bytes_per_token: float = 4.0
    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def text(self, part: Column) -> Column:
        text = F.coalesce(part["text"], F.lit(""))
        return self._flat(
            "text", part, F.ceil(F.octet_length(text) / self.bytes_per_token), text
        )

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_to_positive_int(part[dim] / self.tile_pixels)
            for dim in ("width", "height")
        )
        return self._flat("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def audio(self, part: Column) -> Column:
        return self._flat(
            "audio",
            part,
            _ceil_to_positive_int(part["seconds"]) * self.tokens_per_second,
        )

    def document(self, part: Column) -> Column:
        return self._flat(
            "document",
            part,
            _ceil_to_positive_int(part["pages"]) * self.tokens_per_page,
        )

    @staticmethod
    def _flat(
        kind: str, part: Column, estimated_tokens: Column, text: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(text).cast("string").alias("text"),
            part["uri"].alias("uri"),
            F.coalesce(part["tokens"], estimated_tokens).cast("long").alias("tokens"),
        )


def _ceil_to_positive_int(value: Column) -> Column:
    return F.greatest(F.ceil(value).try_cast("int"), F.lit(1)).cast("long")
