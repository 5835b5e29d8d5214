"""Determine which of the licences mentioned in a text are binding."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

from arearisk.llm.license_templates import CATEGORIES, RESERVED_LICENSE_ID

# A rights reservation and a grant within this many characters are treated as the same notice.
NOTICE_CHARS = 300

_SPDX_TAG = re.compile(r"(?i)SPDX-License-Identifier:")
_SPDX_TOKEN = re.compile(
    r"(?i)[ \t]*(?:([()])|(AND|OR)\b|([\w.+-]+)(?: +WITH +[\w.-]+)?)"
)


def _restrictiveness_rank(findings: list[dict]) -> int:
    """Return the rank of the strictest category. Alternatives with no known licence rank last."""
    return max(
        (CATEGORIES.index(finding["category"]) for finding in findings),
        default=len(CATEGORIES),
    )


def _parse_expression(
    text: str, pos: int, resolve_id: Callable[[str], dict | None]
) -> list[dict]:
    findings = []
    stack = [[[]]]
    expects_operand = True
    while (token := _SPDX_TOKEN.match(text, pos)) and expects_operand == bool(
        token[3] or token[1] == "("
    ):
        pos = token.end()
        expects_operand = not (token[3] or token[1] == ")")
        if token[1] == "(":
            stack.append([[]])
        elif token[1] and len(stack) > 1:
            least_restrictive = min(stack.pop(), key=_restrictiveness_rank)
            stack[-1][-1] += least_restrictive
        elif (token[2] or "").upper() == "OR":
            stack[-1].append([])
        elif token[3] and (finding := resolve_id(token[3])):
            findings.append(
                finding
                | {"start": token.start(3), "end": token.end(3), "binding": False}
            )
            stack[-1][-1].append(findings[-1])
    for alternatives in stack:
        for finding in min(alternatives, key=_restrictiveness_rank):
            finding["binding"] = True
    return findings


def parse_spdx_expressions(
    text: str, resolve_id: Callable[[str], dict | None]
) -> Iterator[list[dict]]:
    """Yield the findings for the ids in each SPDX expression, such as ``MIT OR GPL-3.0-only``.

    All operands of AND are binding. For OR, only the least restrictive alternative is binding.
    """
    return (
        _parse_expression(text, tag.end(), resolve_id)
        for tag in _SPDX_TAG.finditer(text)
    )


def override_rights_reserved(findings: list[dict]) -> None:
    """Mark "All rights reserved" as non-binding when a grant in the same notice overrides it.

    The BSD licence, for example, begins with such a reservation. ``findings`` must be sorted by
    position and is modified in place.
    """
    grants = [
        finding for finding in findings if finding["license"] != RESERVED_LICENSE_ID
    ]
    notice_ends = [grant["end"] + NOTICE_CHARS for grant in grants]
    for finding in findings:
        grant_idx = bisect_left(notice_ends, finding["start"])
        if finding["license"] == RESERVED_LICENSE_ID and grant_idx < len(grants):
            finding["binding"] = (
                grants[grant_idx]["start"] > finding["end"] + NOTICE_CHARS
            )
