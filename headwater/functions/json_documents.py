"""UDFs for arbitrarily nested JSON documents, which built-in expressions cannot traverse.

They process Arrow batches and expect valid JSON; validate in the JVM first.
"""

import decimal
import functools
import hashlib
import json
import math
from collections import Counter
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType

_MAX_DIGITS = 100_000_000
_DIFF_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("path", "old_value", "new_value"), pa.string()))
)
_PATH_COUNT_TYPE = pa.struct(
    {"path": pa.string(), "json_type": pa.string(), "count": pa.int64()}
)
_SHAPE_TYPE = pa.struct({"shape": pa.binary(), "paths": pa.list_(_PATH_COUNT_TYPE)})
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    tuple: "number",
    bool: "boolean",
    type(None): "null",
}


def _parse_exact_number(text: str) -> tuple[float, str]:
    """Return a number in compact canonical form, tagged with NaN, which JSON cannot contain."""
    context = decimal.Context(
        len(text), Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN, traps=[]
    )
    value = context.normalize(context.create_decimal(text)) or decimal.Decimal(0)
    return math.nan, str(value)


def _make_json_parser() -> Callable[[str], Any]:
    """Return a per-batch parser that preserves numeric precision and caches parsed numbers."""
    parse_number = functools.cache(_parse_exact_number)
    decoder = json.JSONDecoder(parse_int=parse_number, parse_float=parse_number)
    return lambda text: decoder.raw_decode(text.lstrip())[0]


def _flatten_values(document: dict) -> list[tuple[str, Any]]:
    """Return a (path, value) pair for every value below the root, omitting array indices."""
    entries = list(document.items())
    for path, value in entries:
        if type(value) is dict:
            entries += [(f"{path}.{key}", child) for key, child in value.items()]
        elif type(value) is list:
            entries += [(f"{path}[]", item) for item in value]
    return entries


def _flatten_leaves(document: dict) -> dict[tuple, Any]:
    """Return all leaf values, keyed by their path of object keys and array indices."""
    leaves, queue = {}, [((), document)]
    for key_path, value in queue:
        if value and type(value) in (dict, list):
            children = value.items() if type(value) is dict else enumerate(value)
            queue += [((*key_path, segment), child) for segment, child in children]
        elif key_path:
            leaves[key_path] = value
    return leaves


def _diff_documents(old: dict[tuple, Any], new: dict[tuple, Any]) -> list[tuple]:
    """Return a unique path, old value and new value for each changed leaf.

    The key ``x.y`` and the key ``y`` nested in ``x`` format to the same path. If both changed, the
    one with fewer segments uses a JSON array of its segments as the path instead.
    """
    changed_paths = (old.keys() ^ new.keys()) | {
        key for key in old if old[key] != new.get(key, old[key])
    }
    diffs = {}
    for key_path in sorted(
        changed_paths, key=lambda key_path: (-len(key_path), json.dumps(key_path))
    ):
        path = "".join(
            f"[{segment}]" if type(segment) is int else f".{segment}"
            for segment in key_path
        )[1:]
        segments = list(key_path)
        while _replace_lone_surrogates(path) in diffs:
            path, segments = json.dumps(segments), [segments]
        diffs[_replace_lone_surrogates(path)] = _format_leaf(
            old, key_path
        ), _format_leaf(new, key_path)
    return [(path, *values) for path, values in diffs.items()]


def _format_leaf(leaves: dict[tuple, Any], key_path: tuple) -> str | None:
    if key_path not in leaves:
        return None
    value = leaves[key_path]
    if type(value) is not tuple:
        return (
            _replace_lone_surrogates(value) if type(value) is str else json.dumps(value)
        )
    number = decimal.Decimal(value[1])
    if not number.is_finite() or abs(number.adjusted()) > _MAX_DIGITS:
        raise ValueError(
            f"the number {number} at {key_path} is too long to store in plain decimals"
        )
    return format(number, "f")


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which are valid in JSON escapes but not in UTF-8."""
    return text.encode(errors="replace").decode()


@arrow_udf(BinaryType())
def value_digest(texts: pa.Array) -> pa.Array:
    """Hash each document, ignoring key order, whitespace, escaping and number formatting."""
    parse_json = _make_json_parser()
    encode = json.JSONEncoder(sort_keys=True, check_circular=False).encode
    dict_encoded = texts.dictionary_encode()
    canonical_texts = (
        encode(parse_json(text.as_py())) for text in dict_encoded.dictionary
    )
    digests = [hashlib.sha256(text.encode()).digest() for text in canonical_texts]
    return pa.array(digests, pa.binary()).take(dict_encoded.indices)


@arrow_udf(from_arrow_type(_DIFF_TYPE))
def leaf_differences(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
    """Diff the leaves of two documents; a value is null if its path is missing or not a leaf.

    Numbers use fixed-point notation. A changed number with over 100 million digits raises an error.
    """
    parse_json = _make_json_parser()
    flattened_pairs = (
        [_flatten_leaves(parse_json(text.as_py())) for text in pair]
        for pair in zip(old_texts, new_texts)
    )
    return pa.array(
        [_diff_documents(old, new) for old, new in flattened_pairs], _DIFF_TYPE
    )


@arrow_udf(from_arrow_type(_SHAPE_TYPE))
def shapes(texts: pa.Array) -> pa.Array:
    """Compute a schema fingerprint (``shape``) from each document's paths and JSON types.

    Most documents share a schema with many others, so the path counts (``paths``) are returned
    only for the first document with each schema in a batch, and are null for the rest.
    """
    parse_json = _make_json_parser()
    digest_cache = {}
    results = []
    for text in texts:
        entries = _flatten_values(parse_json(text.as_py()))
        shape = tuple([(path, type(value)) for path, value in entries])
        digest, paths = digest_cache.get(shape), None
        if digest is None:
            counts = Counter(shape).items()
            paths = [
                (_replace_lone_surrogates(path), _TYPE_NAMES[value_type], count)
                for (path, value_type), count in counts
            ]
            digest = digest_cache[shape] = hashlib.sha256(
                json.dumps(paths).encode()
            ).digest()
        results.append((digest, paths))
    return pa.array(results, _SHAPE_TYPE)
