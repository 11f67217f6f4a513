"""Pretty-print valid JSON while preserving its values, key order and number formatting."""

import json
import re

_INDENT = "    "
_STRING_PATTERN = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*")')
_BRACKET_PATTERN = re.compile(r"(\[\]|\{\}|[\[\]{}])")
_NON_ASCII_PATTERN = re.compile(r"[^\x00-\x7f]+")


def indent(text: str) -> str:
    """Format JSON as ASCII with four-space indents, preserving key order and number formatting."""
    parts = _STRING_PATTERN.split(text)
    # Replace each string with a placeholder quote so all remaining punctuation is structural.
    skeleton = "".join('"'.join(parts[::2]).split())
    parts[::2] = _indent_skeleton(skeleton).split('"')
    if "\\" in text or not text.isascii():
        parts[1::2] = map(_to_ascii_literal, parts[1::2])
    return "".join(parts)


def _indent_skeleton(skeleton: str) -> str:
    parts, line_prefix = [], "\n"
    for token in _BRACKET_PATTERN.split(skeleton.replace(":", ": ")):
        if token in ("[", "{"):
            line_prefix += _INDENT
            parts.append(token + line_prefix)
        elif token in ("]", "}"):
            line_prefix = line_prefix.removesuffix(_INDENT)
            parts.append(line_prefix + token)
        else:
            parts.append(token.replace(",", "," + line_prefix))
    return "".join(parts)


def _to_ascii_literal(literal: str) -> str:
    """Re-encode a JSON string literal as ASCII with minimal escaping."""
    normalized = (
        json.dumps(json.loads(literal), ensure_ascii=False)
        if "\\" in literal
        else literal
    )
    return _NON_ASCII_PATTERN.sub(lambda match: json.dumps(match[0])[1:-1], normalized)
