"""Secret detection rules: regex patterns with length and entropy checks."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class SecretRule:
    """Detects a secret in capture ``group`` of ``pattern``, given a minimum length and entropy (bits per character).

    With ``whole_match``, the rule reports the full match, such as a name and its value, instead of just the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0
    whole_match: bool = False

    def spans(self, text: str, secret_only: bool = False) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) spans to report or, with ``secret_only``, the spans to redact.

        Matches are leftmost and non-overlapping. Those that fail the length or entropy check are skipped.
        """
        for match in re.finditer(self.pattern, text, re.ASCII):
            secret = match[self.group] or ""
            if len(secret) >= self.min_length and (
                not self.min_entropy or _entropy(secret) >= self.min_entropy
            ):
                yield match.span(
                    0 if self.whole_match and not secret_only else self.group
                )


def _entropy(text: str) -> float:
    return -sum(
        count * math.log2(count / len(text)) for count in Counter(text).values()
    ) / len(text)


# Values assigned to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----|(?:\s+[A-Za-z0-9+/=]{16,})*)",
    ),
    SecretRule("age_key", r"AGE-SECRET-KEY-1[A-Z0-9]{58}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer +([\w.~+/-]{20,}=*)", group=1, min_entropy=3.5),
    SecretRule("basic_auth", r"(?i)authorization: *basic +([a-z0-9+/]{8,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]{1,100}:([^\s/@]{3,200})@", group=1),
    SecretRule(
        "named_key",
        r"""(?i)(?:access|private|secret|signing|encryption)[_-]?key["']? *[:=] *["']?([\w+/=-]{16,})""",
        group=1,
        min_entropy=3.0,
    ),
    SecretRule("aws_session", r"\bASIA[A-Z0-9]{16}\b", min_entropy=3.0),
    SecretRule("azure_storage", r"AccountKey=([A-Za-z0-9+/]{86}==)", group=1),
    SecretRule("google_api", r"\bAIza[\w-]{35}"),
    SecretRule("google_oauth", r"\b(?:GOCSPX-|ya29\.)[\w-]{24,}"),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abeprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "slack_webhook", r"hooks\.slack\.com/services/([A-Za-z0-9/]{30,})", group=1
    ),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("sendgrid", r"\bSG\.[\w-]{22}\.[\w-]{43}"),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}\b"),
    SecretRule("pypi", r"\bpypi-AgE[\w-]{50,}"),
    SecretRule("hugging_face", r"\bhf_[A-Za-z0-9]{34,}"),
    SecretRule("service_key", r"\bsk-[\w-]{32,}", min_entropy=4.0),
)

SECRET_RULES = BASE_RULES + FORMAT_RULES
