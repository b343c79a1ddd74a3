"""Python reference implementations of the operators, and helpers to summarize their results."""

from __future__ import annotations

import re
import struct
from collections import Counter, defaultdict

from tokenizers import Tokenizer

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_identifiers(text):
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, match.start(), match.end()


def reference_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_encode(tokenizer_path, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    expected = {}
    for doc_id, text in sorted(texts.items()):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        expected[doc_id] = (
            offset,
            len(token_ids),
            struct.pack(f"<{len(token_ids)}I", *token_ids),
        )
        offset += len(token_ids)
    return expected


def expected_tokens(rates):
    totals = Counter()
    for row in rates:
        totals[row.source] += row.rate * row.n_tokens
        totals.update(
            {
                domain: row.rate * row.n_tokens * p
                for domain, p in row.posteriors.items()
            }
        )
    return totals


def group_ids_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row.doc_id)
    return shards
