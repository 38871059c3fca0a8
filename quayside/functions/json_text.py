"""Strict JSON parsing that preserves values as they appear in the source.

Spark's JSON functions accept trailing garbage and reformat numbers (``12345678.50`` becomes
``1.23456785E7``), which would corrupt regex reports and casts. These Arrow functions strictly parse each
document once for all requested paths and preserve each value's original text.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One JSON path step: the key to look up in an object, and the index to look up in an array.
PathStep = tuple[str | None, int | None]
Path = tuple[PathStep, ...]

LEAF_COUNTS_SCHEMA = "task_id bigint, json_path string, value_kind string, n_values bigint, n_lines bigint"

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")
_LONE_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")
_VALUE_KINDS = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "empty_array",
    dict: "empty_object",
}
_CONTAINERS = {"[": list, "{": dict}
_CLOSING_BRACKETS = {list: "]", dict: "}"}


class StrictDecoder(json.JSONDecoder):
    """Decoder that accepts only valid JSON, at any nesting depth, and passes each number's raw text to ``number``."""

    def __init__(self, number: type) -> None:
        def reject_constant(constant: str) -> None:
            raise ValueError(f"{constant} is not JSON")

        super().__init__(
            parse_int=number, parse_float=number, parse_constant=reject_constant
        )

    def raw_decode(self, s: str, idx: int = 0) -> tuple[object, int]:
        try:
            return super().raw_decode(s, idx)
        except RecursionError:
            return self.raw_decode_flat(s, idx)

    def raw_decode_flat(self, text: str, pos: int) -> tuple[object, int]:
        """Decode iteratively with an explicit stack. Slower than ``raw_decode``, but avoids the recursion limit."""
        stack: list[tuple[list | dict, str | None]] = []
        while True:
            if container_type := _CONTAINERS.get(text[pos : pos + 1]):
                value = container_type()
                pos = _WHITESPACE_PATTERN.match(text, pos + 1).end()
                is_complete = text.startswith(_CLOSING_BRACKETS[container_type], pos)
                pos += is_complete
            else:
                (value, pos), is_complete = super().raw_decode(text, pos), True
            while is_complete:
                if not stack:
                    return value, pos
                parent, key = stack.pop()
                if key is None:
                    parent.append(value)
                else:
                    parent[key] = value
                value = parent
                pos = _consume_delimiter(
                    text, pos, ",", _CLOSING_BRACKETS[type(parent)]
                )
                is_complete = text[pos - 1] != ","
            key = None
            if type(value) is dict:
                key, pos = super().raw_decode(
                    text, _consume_delimiter(text, pos, '"') - 1
                )
                pos = _consume_delimiter(text, pos, ":")
            stack.append((value, key))
            pos = _WHITESPACE_PATTERN.match(text, pos).end()


def extract_json_values(document: Column, paths: Sequence[Path]) -> Column:
    """Return an array column with the text at each path. The array is null if the document is not valid JSON."""

    def read_json_paths(documents: pa.Array) -> pa.Array:
        decoder = StrictDecoder(number=str)
        extracted = [
            _extract_paths(text, paths, decoder)
            for text in documents.drop_null().to_pylist()
        ]
        # Rows from other sources arrive as nulls and skip the loop above; restore their positions here.
        not_null = documents.is_valid().to_numpy(zero_copy_only=False)
        return pa.array(extracted, pa.list_(pa.string())).take(
            pa.array(not_null.cumsum() - 1, mask=~not_null)
        )

    return arrow_udf(read_json_paths, "array<string>")(document)


def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of leaf paths from batches of ``task_id`` and ``line_text``, for use with ``mapInArrow``."""
    decoder = StrictDecoder(number=float)
    for batch in batches:
        n_values, n_lines = Counter(), Counter()
        for task_id, text in zip(
            batch["task_id"].to_pylist(), batch["line_text"].to_pylist()
        ):
            leaves = [(task_id, *leaf) for leaf in _iter_leaves(text, decoder)]
            n_values.update(leaves)
            n_lines.update(set(leaves))
        if n_values:
            columns = zip(
                *((*leaf, count, n_lines[leaf]) for leaf, count in n_values.items())
            )
            names = [column.split()[0] for column in LEAF_COUNTS_SCHEMA.split(",")]
            yield pa.record_batch([pa.array(column) for column in columns], names=names)


def scalar_paths(
    batches: Iterator[pa.RecordBatch], max_depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct paths to non-null scalars as ``steps``: keys (as SQL literals) and array indexes.

    An object or array at ``max_depth`` is treated as a scalar.
    """
    decoder = StrictDecoder(number=float)
    for batch in batches:
        paths = set()
        for text in batch[0].drop_null().to_pylist():
            stack = [((), _parse_object_or_empty(text, decoder))]
            while stack:
                steps, node = stack.pop()
                if len(steps) >= max_depth:
                    paths.add(steps)
                    continue
                for step, child in (
                    node.items() if type(node) is dict else enumerate(node)
                ):
                    if type(child) in _CLOSING_BRACKETS:
                        stack.append((steps + (step,), child))
                    elif child is not None:
                        paths.add(steps + (step,))
        formatted_paths = (
            [_format_path_step(step) for step in steps] for steps in paths
        )
        encodable_paths = [
            steps
            for steps in formatted_paths
            if not _LONE_SURROGATE_PATTERN.search("".join(steps))
        ]
        yield pa.record_batch(
            {"steps": pa.array(encodable_paths, pa.list_(pa.string()))}
        )


def _format_path_step(step: str | int) -> str:
    return "'" + step.replace("'", "''") + "'" if type(step) is str else str(step)


def _consume_delimiter(text: str, pos: int, *delimiters: str) -> int:
    """Return the offset after the next non-whitespace character, which must be one of ``delimiters``."""
    pos = _WHITESPACE_PATTERN.match(text, pos).end()
    if not text.startswith(delimiters, pos):
        raise ValueError(f"expected one of {delimiters} at character {pos}")
    return pos + 1


def _extract_paths(
    text: str, paths: Sequence[Path], decoder: json.JSONDecoder
) -> list[str | None] | None:
    try:
        root = decoder.decode(text)
    except ValueError:
        return None
    values = []
    for path in paths:
        node = root
        for key, index in path:
            if type(node) is dict:
                node = node.get(key)
            elif (
                type(node) is list
                and index is not None
                and -len(node) <= index < len(node)
            ):
                node = node[index]
            else:
                node = None
        if node is None or type(node) is str:
            values.append(node)
        else:
            values.append(
                str(node).lower()
                if type(node) is bool
                else _extract_raw_json(text, path, decoder)
            )
    if "\\u" in text:
        return [
            None if value and _LONE_SURROGATE_PATTERN.search(value) else value
            for value in values
        ]
    return values


def _extract_raw_json(text: str, path: Path, decoder: json.JSONDecoder) -> str:
    """Return the raw JSON text of the object or array at ``path``, which must exist."""
    text = text.strip()
    for key, index in path:
        items, end = [], 1
        while (start := _SEPARATOR_PATTERN.match(text, end).end()) < len(text) - 1:
            value, end = decoder.raw_decode(text, start)
            items.append((value, text[start:end]))
        if text[0] == "{":
            text = {
                name: raw_value
                for (name, _), (_, raw_value) in zip(items[::2], items[1::2])
            }[key]
        else:
            text = items[index][1]
    return text


def _parse_object_or_empty(text: str, decoder: json.JSONDecoder) -> dict:
    """Parse ``text`` as a JSON object, returning an empty dict if it is invalid or not an object."""
    try:
        root = decoder.decode(text)
    except ValueError:
        return {}
    return root if type(root) is dict else {}


def _iter_leaves(text: str, decoder: json.JSONDecoder) -> Iterator[tuple[str, str]]:
    """Yield the path and value kind of each leaf in ``text``, or nothing if it is not a valid JSON object."""
    stack = [("$", root)] if (root := _parse_object_or_empty(text, decoder)) else []
    while stack:
        path, node = stack.pop()
        if node and type(node) is dict:
            stack += [(f"{path}.{key}", child) for key, child in node.items()]
        elif node and type(node) is list:
            stack += [(f"{path}[]", child) for child in node]
        else:
            sanitized_path = (
                path if path.isascii() else _LONE_SURROGATE_PATTERN.sub("�", path)
            )
            yield sanitized_path, _VALUE_KINDS.get(type(node), "null")
