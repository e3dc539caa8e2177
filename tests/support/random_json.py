"""Generate synthetic JSON strings for fuzz tests. About half are slightly corrupted."""

import json
import random

SCALARS = [
    "0",
    "-1.50",
    "2e-3",
    "true",
    "false",
    "null",
    '""',
    '"a,b"',
    '"],["',
    r'"\\"',
    r'"\",\\\",{"',
    '"é,📈:"',
]
KEYS = ['"op"', '"data"', r'"\u006fp"', '"a,"', '"op,op"', '""']
CORRUPTION_CHARS = ["", "", *'[]{},:"\\0-.e \tx', "\x01"]


def generate_json_value(rng, depth):
    def pad(text):
        return rng.choice(["", "", " ", "\n  "]) + text + rng.choice(["", "", "\r\n"])

    value_kind = rng.choice("[{{s" if depth else "s")
    if value_kind == "s":
        return pad(rng.choice(SCALARS))
    values = [generate_json_value(rng, depth - 1) for _ in range(rng.randint(0, 4))]
    if value_kind == "[":
        return pad(f"[{','.join(values) or pad('')}]")
    return pad(
        "{" + ",".join(f"{pad(rng.choice(KEYS))}:{value}" for value in values) + "}"
    )


def generate_json_texts(n_texts, seed=0):
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        text = generate_json_value(rng, rng.randint(1, 4))
        json.loads(text)
        if rng.random() < 0.6:
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(CORRUPTION_CHARS)
                + text[offset + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts
