"""Classify invalid JSON using a tokenizer and a stack-based parser."""

import regex

_STRING = regex.compile(r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"')
_SCALAR = regex.compile(
    r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null"
)
_TOKEN = regex.compile(r'(?s)"(?:[^"\\]|\\.?)*"?|[\[\]{},:]|[^"\[\]{},: \t\r\n]+')


def _read(text):
    """Return 'whole' for valid JSON, 'begun' for a valid but incomplete prefix, or 'wrong' otherwise."""
    stack, expected = [], {"value"}
    for token_match in _TOKEN.finditer(text):
        token = token_match[0]
        is_last = token_match.end() == len(text)
        if token in ("[", "{") and "value" in expected:
            stack.append("]" if token == "[" else "}")
            expected = {stack[-1], "value" if token == "[" else "key"}
        elif token in (",", ":") and token in expected:
            expected = {"key" if token == "," and stack[-1] == "}" else "value"}
        elif token in ("]", "}") and token in expected:
            stack.pop()
            expected = {",", stack[-1]} if stack else set()
        else:
            is_key = "key" in expected and token[0] == '"'
            match = (_STRING if token[0] == '"' else _SCALAR).fullmatch(
                token, partial=is_last
            )
            if not match or not (is_key or "value" in expected):
                return "wrong"
            if match.partial:
                return "begun"
            expected = {":"} if is_key else {",", stack[-1]} if stack else set()
    return "begun" if expected else "whole"


def fault(text):
    first_char = (text or "").lstrip(" \t\r\n")[:1]
    if not first_char:
        return "empty"
    fallback_fault = {"{": "malformed", "[": "malformed", "<": "markup"}.get(
        first_char, "plain_text"
    )
    return {"whole": None, "begun": "truncated", "wrong": fallback_fault}[_read(text)]


def json_faults(tables):
    documents = {
        ("submissions", "body", r["submission_id"], r["sender"], r["body"])
        for r in tables["submissions"]
    }
    for event in tables["submission_events"]:
        documents.add(
            (
                "submission_events",
                "response",
                event["event_id"],
                None,
                event["response"] or "{}",
            )
        )
    for request in tables["relay_requests"]:
        if "json" in request["content_type"].lower():
            documents.add(
                (
                    "relay_requests",
                    "body",
                    request["request_id"],
                    request["source_server"],
                    request["body"],
                )
            )
    for tracker_import in tables["tracker_imports"]:
        documents.add(
            (
                "tracker_imports",
                "body",
                tracker_import["request_id"],
                None,
                tracker_import["body"],
            )
        )
        documents.add(
            (
                "tracker_imports",
                "response",
                tracker_import["request_id"],
                None,
                tracker_import["response"] or "{}",
            )
        )
    return [
        (*source, fault_type, len(text or ""))
        for *source, text in documents
        if (fault_type := fault(text))
    ]
