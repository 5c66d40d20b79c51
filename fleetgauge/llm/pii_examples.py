"""Training examples for unannotated corpora, generated by injecting synthetic PII into the corpus text.

All PII values are synthetic. Hard negatives (non-PII look-alikes) are also injected to reduce false positives.
"""

import random
import re
import string
from collections.abc import Sequence

from fleetgauge.llm.pii_features import TRIGGER_PATTERN, VOCABULARY
from fleetgauge.llm.pii_patterns import Span, luhn_checksum

# Template syntax: <> delimits the entity, # is a random digit, and {name} is a placeholder for `_fill_template`.
TEMPLATES = {
    "name": [
        "{Title}. <{Word}>",
        "{Title} <{Word} {Word}>",
        "{Title}. <{Given} {Word}>",
        "<{Given} {Word}>",
        "<{Given} {A}. {Word}>",
        "my name is <{Word} {Word}>",
        "Name: <{Word} {Word}>",
        "Name: <{Given} {Word}>",
        "signed <{Word} {Word}>",
        "Sincerely,\n<{Word} {Word}>",
    ],
    "address": [
        "<{count} {Word} {Street}>",
        "<{count} {Word} {Word} {Street}>",
        "lives at <{count} {Word} {Street}>",
        "<{count} {Word} {Street}, {Word}, {A}{A} #####>",
    ],
    "birth_date": [
        "born <{day} {Month} {year}>",
        "born on <{Month} {day}, {year}>",
        "DOB: <{mm}/{dd}/{year}>",
        "date of birth: <{year}-{mm}-{dd}>",
        "birthday is <{dd}.{mm}.{year}>",
        "born on <{year}-{mm}-{dd}>",
    ],
    "id_number": [
        "SSN: <###-##-####>",
        "<###-##-####>",
        "ssn <#########>",
        "passport number <{A}########>",
    ],
    "bank_account": [
        "IBAN <{A}{A}## #### #### #### #### ##>",
        "IBAN: <{A}{A}####################>",
    ],
    "secret": [
        "password={quoted}",
        "token = {quoted}",
        "api_key: {quoted}",
        "secret = {quoted}",
        "pwd={quoted}",
        "the password is <{code}>",
        "Bearer <{code}>",
        "<AKIA{capitals}>",
    ],
    "spelled_email": [
        "<{word} at {word} dot {domain}>",
        "<{word} [at] {word} [dot] {domain}>",
        "<{word} dot {word} at {word} dot {domain}>",
        "<{word}(at){word}(dot){domain}>",
    ],
    "ip_address": [
        "<{octet}.{octet}.{octet}.{octet}>",
        "<2001:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}>",
    ],
    "card_number": ["<{card}>", "card <{card}>"],
    "phone_number": [
        "<(###) ###-####>",
        "<###-###-####>",
        "<+# (###) ###-####>",
        "<+## ### #######>",
        "phone: <0## #### ####>",
        "Tel. <0#### ######>",
        "mobile <0#########>",
        "fax <###.###.####>",
    ],
}
NEGATIVE_TEMPLATES = [
    "Version #.#.",
    "version #.",
    "v#.##.#",
    "{Word} {Word}, {Word} #.#",
    "{A}{A}{A} {Word} {Word} {Word}, {word} #",
    "in {year}",
    "Copyright (c) {year} {Word} {Word}",
    "{year}-{year}",
    "on {Month} {day}, {year}",
    "{day} {Month} {year}",
    "{year}-{mm}-{dd}",
    "{mm}/{dd}/{year}",
    "at ##:##:##",
    "$#,###.##",
    "##%",
    "{count}",
    "{count} {count} {count} {count}",
    "order #########",
    "########",
    "#############",
    "{not_card}",
    "pages ###-###",
    "ISBN 978-#-##-######-#",
    "#.######",
    "9##.{octet}.{octet}.4##",
    "{count} {Word}",
    "{count} {word} street",
    "{word}#",
    "{word}#{word}",
    "{Word}##",
    "{A}##",
    "#x#",
    "{Given}",
    "{Given} {word}",
    "{Given}. {Word}",
    "the name of",
    "the password is required",
    "a token of",
    "the key is {word}",
    "secret {word}",
    "by phone",
    "born in {Word}",
    "dot {word}",
    "miss {word}",
    "@{word}",
    "{word}@@@",
    "{A}{A} #####-####",
    "2#########",
    "+####",
    "{rule} {count}",
    "the key raises {Word}{Word}",
    'a "{Word}{Word}" token',
    *["{count}{noise}", "{noise} key {noise}"] * 4,
]


def planted_example(prose: str, seed: int) -> tuple[str, list[Span]]:
    """Inject one to three entities or hard negatives into words from `prose`; return the text and entity spans."""
    rng = random.Random(seed)
    words = [
        word
        for word in prose.split(" ")
        if 0 < len(word) < 30 and not re.search(TRIGGER_PATTERN, word)
    ] or ["and"]
    offset = rng.randrange(len(words))
    context_words = (words[offset:] + words * 16)[:16]
    filler_words = [
        word for word in words if word.isalpha() and word.islower() and len(word) > 1
    ] or ["lorem", "ipsum"]

    text = "".join(f"{word} " for word in context_words[: rng.choice([0, 3, 8, 8])])
    spans = []
    for _ in range(rng.choice([1, 1, 1, 2, 3])):
        kind = (
            rng.choice([*TEMPLATES, "name", "secret"]) if rng.random() < 0.5 else None
        )
        snippet = _fill_template(
            rng.choice(TEMPLATES[kind] if kind else NEGATIVE_TEMPLATES),
            filler_words,
            rng,
        )
        if kind:
            spans.append(
                Span(
                    kind,
                    len(text) + snippet.index("<"),
                    len(text) + snippet.index(">") - 1,
                )
            )
        text += re.sub("[<>]", "", snippet) + " "
    text = text[:-1] + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
    return text + " ".join(context_words[rng.choice([8, 8, 16]) :]), spans


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def random_card_number(checksum_offset: int) -> str:
        digits = rng.choice("3456") + random_string(string.digits, 13, 14, 14, 14)
        digits += str((checksum_offset - luhn_checksum(digits + "0")) % 10)
        bounds = [0, 4, 10, 15] if len(digits) == 15 else [0, 4, 8, 12, 16]
        return rng.choice(["", "", " ", "-"]).join(
            digits[start:end] for start, end in zip(bounds, bounds[1:])
        )

    def random_secret() -> str:
        return random_string(
            rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits]),
            8,
            12,
            18,
            24,
            32,
            40,
        )

    generators = {
        "A": lambda: random_string(string.ascii_uppercase, 1),
        "capitals": lambda: random_string(string.ascii_uppercase + "234567", 15)
        + random_string("234567", 1),
        "card": lambda: random_card_number(0),
        "code": random_secret,
        "count": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
        "day": lambda: str(rng.randint(1, 28)),
        "dd": lambda: f"{rng.randint(1, 28):02d}",
        "domain": lambda: rng.choice(VOCABULARY["domain"].split()),
        "Given": lambda: rng.choice(VOCABULARY["given"].split()).title(),
        "hex": lambda: random_string(string.hexdigits[:16], 3, 4, 4),
        "mm": lambda: f"{rng.randint(1, 12):02d}",
        "Month": lambda: rng.choice(VOCABULARY["month"].split()).title(),
        "noise": lambda: "".join(
            rng.choices(
                [*"[[]](){}+-*/=:;,.'\"_|0123    ", *words[:8]], k=rng.randint(2, 12)
            )
        ),
        "not_card": lambda: random_card_number(rng.randint(1, 9)),
        "octet": lambda: str(rng.randrange(rng.choice([10, 256, 256, 256]))),
        "quoted": lambda: rng.choice(["<{}>", '"<{}>"', "'<{}>'"]).format(
            random_secret()
        ),
        "rule": lambda: rng.choice("-=.:*") * rng.randint(3, 30),
        "Street": lambda: rng.choice(VOCABULARY["street"].split()).title(),
        "Title": lambda: rng.choice(["Dr", "Mr", "Mrs", "Ms", "Prof"]),
        "word": lambda: rng.choice(words),
        "Word": lambda: rng.choice(words).title(),
        "year": lambda: str(rng.randint(1930, 2030)),
    }
    return re.sub(
        r"#|\{(\w+)}",
        lambda m: generators[m[1]]() if m[1] else random_string(string.digits, 1),
        template,
    )
