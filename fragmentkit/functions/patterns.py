"""Extract required literal substrings from Java regular expressions."""

import re
from collections.abc import Iterator
from itertools import groupby

QUOTED_LITERAL_PATTERN = re.compile(r"\\Q(.*?)(?:\\E|\Z)|\\.", re.DOTALL)
# With these flags, literal characters in the pattern may not match verbatim.
UNSUPPORTED_FLAGS_PATTERN = re.compile(r"\(\?[a-zA-Z-]*[xc]")
TOKEN_PATTERN = re.compile(
    r"""
      (?P<repeat> (?: [?*+] | \{[0-9]+(?:,[0-9]*)?\} )+ )
    | (?P<glance> \(\?<?[=!] )
    | (?P<other>  [.^$] | \(\?[a-zA-Z-]*\) | \\[pPNxb]\{[^}]*\} | \\k<[^>]*> | \\[pPc]. | \\x.. | \\u.... | \\[0-9]+
                  | \\[a-zA-Z] )
    | (?P<open>   \( (?: \?<[a-zA-Z0-9]+> | \?[a-zA-Z-]*[:>] )? )
    | (?P<close>  \) )
    | (?P<choice> \| )
    | (?P<set>    \[ )
    | \\? (?P<text> . )
    """,
    re.DOTALL | re.VERBOSE,
)
CHAR_CLASS_TOKEN_PATTERN = re.compile(r"\[\^?\]?|\\c.|\\?.", re.DOTALL)
NO_REQUIRED_LITERALS = [""]


def required_texts(pattern: str) -> list[str]:
    """Return literals such that every match of a valid pattern contains at least one, or `[""]` if none are known."""
    if UNSUPPORTED_FLAGS_PATTERN.search(
        unquoted := QUOTED_LITERAL_PATTERN.sub(_escape_quoted_literal, pattern)
    ):
        return NO_REQUIRED_LITERALS
    return _parse_alternatives(_tokenize(unquoted))


def _escape_quoted_literal(found: re.Match) -> str:
    return (
        found[0] if found[1] is None else re.sub("[^a-zA-Z0-9]", r"\\\g<0>", found[1])
    )


def _tokenize(pattern: str) -> Iterator[tuple[str, str]]:
    pos = 0
    while token := TOKEN_PATTERN.match(pattern, pos):
        yield token.lastgroup, token[token.lastgroup]
        pos = (
            _find_char_class_end(pattern, pos)
            if token.lastgroup == "set"
            else token.end()
        )


def _find_char_class_end(pattern: str, start: int) -> int:
    depth = 0
    for token in CHAR_CLASS_TOKEN_PATTERN.finditer(pattern, start):
        depth += token[0].startswith("[") - (token[0] == "]")
        if not depth:
            return token.end()
    return len(pattern)


def _parse_alternatives(tokens: Iterator[tuple[str, str]]) -> list[str]:
    """Parse tokens into required literals using a stack of open groups.

    Each group holds a list of alternatives, and each alternative is a list of characters and literal lists.
    """
    stack = [("open", [[]])]
    for token_type, lexeme in tokens:
        parts = stack[-1][1][-1]
        if token_type in ("open", "glance"):
            stack.append((token_type, [[]]))
        elif token_type == "close":
            group_type, inner = stack.pop()
            stack[-1][1][-1].append(
                _select_required_literals(inner)
                if group_type == "open"
                else NO_REQUIRED_LITERALS
            )
        elif token_type == "choice":
            stack[-1][1].append([])
        elif token_type == "repeat" and re.search(r"[?*]|\{0", lexeme):
            parts[-1:] = [NO_REQUIRED_LITERALS]
        else:
            parts.append(lexeme if token_type == "text" else NO_REQUIRED_LITERALS)
    return _select_required_literals(stack[0][1])


def _select_required_literals(alternatives: list[list[str | list[str]]]) -> list[str]:
    """For each alternative, select the character run or group with the greatest minimum literal length."""
    literals = []
    for parts in alternatives:
        candidates = [NO_REQUIRED_LITERALS]
        for is_char, run in groupby(parts, lambda part: isinstance(part, str)):
            candidates += [["".join(run)]] if is_char else run
        literals += max(candidates, key=lambda candidate: min(map(len, candidate)))
    return NO_REQUIRED_LITERALS if "" in literals else literals
