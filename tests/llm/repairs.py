"""Pure-Python reference implementation of conversation repair, using best-first search over edit scripts."""

import hashlib
import heapq
import re
import string
from collections import defaultdict
from itertools import pairwise

NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_faults(messages: list[tuple[str, str]]) -> str:
    faults = ""
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(string.whitespace)[-1:]
        faults += (
            "b"
            if not last_char
            else (
                "d"
                if (role, text) in messages[:i]
                else "-" if last_char in ".!?" else "t"
            )
        )
    return faults


def find_min_cost_repair(messages: list[tuple[str, str]]) -> tuple[int, str, list]:
    faults = find_faults(messages)
    queue = [(0, "", [])]
    visited = set()
    while True:
        cost, edit_script, turns = heapq.heappop(queue)
        pos, role_codes = len(edit_script) - edit_script.count("I"), "".join(
            role[0] for role, _ in turns
        )
        if pos == len(messages) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_script, turns
        if (pos, role_codes[-1:]) in visited:
            continue
        visited.add((pos, role_codes[-1:]))
        edits = [(5, "I", (role, "")) for role in ("user", "assistant")]
        if pos < len(messages):
            heapq.heappush(queue, (cost + 2, edit_script + "D", turns))
            if faults[pos] in "t-":
                truncation_penalty = 5 * (faults[pos] == "t")
                edits += [(truncation_penalty, "K", messages[pos])]
                edits += [
                    (truncation_penalty + 1, "R", (role, messages[pos][1]))
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, turn in edits:
            if turn[0] and turn[0][0] in NEXT_ROLES[role_codes[-1:]]:
                heapq.heappush(
                    queue, (cost + edit_cost, edit_script + edit, [*turns, turn])
                )


def expected_repairs(rows: list[tuple]) -> tuple[dict, dict]:
    """Return the expected report rows (without the ID) and repaired (role, text) turns, keyed by conversation ID."""
    conversations = defaultdict(list)
    report = {}
    repaired = {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        messages, turn_numbers = [turn[2:] for turn in sorted(turns)], {
            turn[1] for turn in turns if turn[0]
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        bad_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(messages)
        )
        cost, edit_script, repaired[conv_id] = find_min_cost_repair(messages)
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired[conv_id])).encode()
        ).hexdigest()
        report[conv_id] = (
            gaps,
            *map(find_faults(messages).count, "bdt"),
            bad_transitions,
            cost,
            edit_script,
            digest,
        )
    return report, repaired
