"""Generate synthetic training data for the span model, for use when no annotations are available."""

import random
import re
import string

from tallybridge.llm.span_features import CUE_WORDS, STREET_SUFFIXES
from tallybridge.llm.span_patterns import Span, is_card

# Semicolon-separated templates for each entity kind, with the entity delimited by « and ».
# Placeholders: 9 is a digit, ^ is an uppercase letter, and {name} is a cue word of that class or another generated
# value. A capitalised placeholder name produces a capitalised value.
_ENTITY_TEMPLATES = {
    "name": """
        {Title}. «{Word}»; {Title} «{Word}»; {Title}. «{Word} {Word}»; {Title} «{Word} {Word}»;
        {Title}. «^. {Word}»; {Title}. «{Word} {Word}-{Word}»; {Naming}: «{Word} {Word}»;
        {naming} {copula} «{Word} {Word}»; {naming} «{Word} {Word}»; {Naming}, «{Word} {Word}»;
        {Owner} {naming}: «{person}»; {owner} {naming} {copula} «{person}»; {Title}. «{person}»; {Naming}: «{person}»;
        {Contact}: «{person}»; {contact} {copula} «{person}»; {Contact} «{person}»; «{Given} {Word}»;
        {word} «{Given} {Word}»; «{Given} ^. {Word}»; «{Given} {Given} {Word}»; «{Given} {Word}-{Word}»""",
    "address": """
        «{number} {Word} {Street}»; «{number} {Word} {Word} {Street}»; «{number} {street} {Word} {Word}»;
        «{number}, {street} {Word}»; «{Street} {Word} {number}»; «{Word}{ending} {number}»;
        «{number}^ {Word} {Street}»; {word}, «{number}^ {Word} {Street}»""",
    "birth_date": "{born} {copula} «{date}»; {born} «{date}»; {Born}: «{date}»",
    "local_phone": """
        «(999) 999-9999»; «999-999-9999»; «999.999.9999»; {phone} «999 999 9999»; {Phone}: «9999 9999999»;
        {Phone}: «99 99 99 99 99»; {Phone}. «999/9999999»; {phone} «999-9999»""",
    "loose_card": "«{card}» 9999; 9999 «{card}»; 199.99.9.99 «{card}»; «{card}» 199.99.9.99; «{card}» 99/99",
    "national_id": "«999-99-9999»; ^^^: «999-99-9999»; «^^ 99 99 99 ^»",
    "iban": """
        «^^99 9999 9999 9999 9999 99»; «^^99 ^^^^ 9999 9999 9999 99»; «^^99 9999 9999 9999 9999 9999»;
        ^^^^: «^^99 9999 9999 9999 9999 9999 999»""",
    "spelled_email": """
        «{word} at {word} dot {word}»; «{word}.{word} at {word} dot {word}»; «{word} [at] {word} [dot] {word}»;
        «{word}(at){word}(dot){word}»; «{word} dot {word} at {word} dot {word}»; «{given} at {word} dot {word}»;
        {contact} «{given} at {word} dot {word}»; {Contact}: «{word} at {word} dot {word}»""",
    "secret": """
        {secret} = "«{key}»"; {secret} = '«{key}»'; {secret}=«{key}»; {Secret}: «{key}»; "{secret}": "«{key}»";
        {word}_{secret}=«{key}»; {word}_{secret} = «{key}»; {Secret} «{key}»; {secret} {copula} «{key}»""",
}

# Hard negatives: text that resembles an entity but is either not PII or already handled by the regex patterns.
_NEGATIVE_TEMPLATES = """
    {Word} 9.9; {word} 9.9.9; ^^ ^^-^^ 9.9; {number}; {number} {Word}; {Word} {number}; 9999-9999; (9999);
    {date}; {copula} {date}; {Word}: {date}; 99:99; $9,999.99; 99%; 999-9-99-999999-9; 999,999,999;
    {number} {number} {number} {number}; 999.999; {word} {key}; {word}={key}; {word} = "{key}"; {word}{number};
    {naming} {word}; {naming} {copula} {word}; {naming}. {Word}; {Naming} {word}; {title} {word}; {Title} {word};
    {title}. {Word}; {title}, {word}; {secret} {word}; {secret} {copula} {word}; {Secret}: {word} {word};
    {secret} = {number}; {secret}. {Word}; {word} dot {word}; {number} {word} {word} {street}; {phone} {number};
    {born} {word} 9999; +9 (999) 999-9999; {word}.99@{word}9.{word}.{word}; 199.99.9.99; 9999999999999999;
    {thing} {naming} {copula} {Word} {Word}; {Thing} {naming}: {Word} {Word}; {thing} {naming} {Word} {Word};
    {word} {thing} {naming} {copula} {Word} {Word}; {thing} {naming}: {Word} {Word}; {Word} {Word};
    {word} {Word} {Word}; {copula} {Word} {Word}; {Word} {Word} {Word}; ^^^ {Word} {Word} {Word}; {Contact} {Word};
    {contact} {copula} {word}; {Contact} | {Word} {Word}; {owner} {word}; {Given} {word}; {Owner} {Word} {Word};
    {word} {at} {word} {at} {word}; {word} {at} {word} {word} {word}; {At} {At} {At}; {Copula} {Copula} {Word};
    {number} {word} {Word} {Word}"""

_PERSON_TEMPLATES = "{Word} {Word}; {Given} {Word}"
_DATE_TEMPLATES = "9999-99-99; 99.99.9999; 99/99/9999; 9/9/9999; {day} {Month} 9999; {Month} {day}, 9999"
_KIND_WEIGHTS = [templates.count(";") + 8 for templates in _ENTITY_TEMPLATES.values()]
_KEY_ALPHABETS = ("0123456789abcdef", string.ascii_letters + string.digits)
_PLACEHOLDER_CHOICES = {
    "9": string.digits,
    "^": string.ascii_uppercase,
    "ending": STREET_SUFFIXES,
    **CUE_WORDS,
}
_PLACEHOLDER = re.compile(r"\{(\w+)\}|[9^]")


def generate_synthetic_examples(
    n_lines: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate (line, entity spans) pairs, each line containing one or two entities or hard negatives."""
    sampler = _TemplateSampler(seed)
    return [sampler.line() for _ in range(n_lines)]


class _TemplateSampler(random.Random):
    """A random number generator that also samples and renders templates."""

    def line(self) -> tuple[str, list[Span]]:
        text, spans = self._prose(self.randint(0, 4)), []
        for _ in range(self.choice((1, 1, 2))):
            kind = (
                self.choices(list(_ENTITY_TEMPLATES), _KIND_WEIGHTS)[0]
                if self.random() < 0.55
                else None
            )
            prefix, *parts = re.split(
                "[«»]",
                self._one_of(_ENTITY_TEMPLATES[kind] if kind else _NEGATIVE_TEMPLATES),
            )
            text = f"{text} {prefix}".lstrip()
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(parts[0])))
            text += "".join(parts) + self.choice(("", "", ",", ".")) + " "
            text += self._prose(self.randint(1, 4), opens_sentence=text.endswith(". "))
        return (text[: spans[-1].end] if kind and self.random() < 0.15 else text), spans

    def _prose(self, n_words: int, opens_sentence: bool = True) -> str:
        words = []
        for _ in range(n_words):
            word = self._filled(
                self.choices(("{word}", "{copula}", "{at}"), (12, 2, 1))[0]
            )
            punctuation = self.choices(("", ",", ".", " |", "!"), (20, 2, 3, 1, 1))[0]
            words.append((word.capitalize() if opens_sentence else word) + punctuation)
            opens_sentence = punctuation in (".", "!")
        return " ".join(words)

    def _one_of(self, templates: str) -> str:
        return self._filled(self.choice(templates.split(";")).strip())

    def _filled(self, template: str) -> str:
        return _PLACEHOLDER.sub(
            lambda match: self._filler(match[1] or match[0]), template
        )

    def _filler(self, placeholder: str) -> str:
        if placeholder.istitle():
            return self._filler(placeholder.lower()).capitalize()
        match placeholder:
            case "word":
                return "".join(
                    self.choices(string.ascii_lowercase, k=self.randint(2, 9))
                )
            case "key":
                return "".join(
                    self.choices(self.choice(_KEY_ALPHABETS), k=self.randint(9, 48))
                ) + self._filler("9")
            case "number" | "day":
                return self._filled(
                    "9" * self.randint(1, 4 if placeholder == "number" else 2)
                )
            case "card":
                prefix = self._filled("9" * 15)
                return next(
                    filter(
                        is_card, (prefix + check_digit for check_digit in string.digits)
                    )
                )
            case "date" | "person":
                return self._one_of(
                    _DATE_TEMPLATES if placeholder == "date" else _PERSON_TEMPLATES
                )
        return self.choice(_PLACEHOLDER_CHOICES[placeholder])
