"""Generate labelled personal data (PII) examples from an unannotated corpus.

Corpus passages provide the background text. Synthetic names, addresses, numbers and secrets are
injected into them, with the context phrases that usually introduce such values. Many are then
repeated without context, as are hard negatives that never had any. Only the links between mentions
can distinguish the two cases. All values are randomly generated.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

# Context phrases that introduce each kind of value.
CONTEXT_TEMPLATES = {
    "name": [
        "Mr. {}",
        "Mr {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Dr {}",
        "Prof. {}",
        "Herr {}",
        "Frau {}",
        "Madame {}",
        "Monsieur {}",
        "Sr. {}",
        "Sra. {}",
        "Dear {},",
        "my name is {}",
        "Name: {}\n",
        "Regards,\n{}\n",
        "Sincerely, {}\n",
        "signed by {}",
        "please contact {}",
    ],
    "email": ["{}", "write to {}", "email: {}"],
    "ip": ["{}", "host {}", "from {}"],
    "card": ["card ending in {}", "card number {}", "Visa {}"],
    "phone": [
        "call {}",
        "call me on {}",
        "Phone: {}",
        "Tel. {}",
        "mobile {}",
        "Fax: {}",
    ],
    "address": ["{}", "lives at {}", "Address: {}\n", "ship to {}"],
    "identifier": [
        "SSN {}",
        "SSN: {}",
        "passport {}",
        "passport no. {}",
        "IBAN {}",
        "tax id {}",
    ],
    "secret": [
        "password: {}",
        "password={}",
        'password = "{}"',
        'token = "{}"',
        "token: {}",
        "Bearer {}",
        'api_key = "{}"',
        "API_KEY={}",
        "secret: '{}'",
    ],
}
# Value formats for each kind. See `PLACEHOLDER_ALPHABETS` for what the placeholders expand to.
VALUE_TEMPLATES = {
    "name": ["~", "~", "~", "~ ~", "& ~", "& ~", "^. ~", "~-~"],
    "email": ["_ [at] _ [dot] com", "_._ (at) _.org", "_[at]_[dot]net"],
    "ip": [
        "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:%%%::%%%%:%%%%",
        "fe80::%%%%:%%%%:%%%%",
    ],
    "card": ["####", "XXXX-XXXX-XXXX-####"],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###-####",
        "0## #### ####",
        "0#########",
        "+1 (###) ###-####",
        "+## ## #### ####",
    ],
    "address": [
        "### ~ Street",
        "## ~ Road",
        "#### ~ ~ Avenue",
        "# ~ Lane",
        "## ~ Street, Apt #",
    ],
    "identifier": ["###-##-####", "^########", "^^####################", "#########"],
    "secret": ["%" * 32, "%" * 40, "?" * 10, "?" * 24, "_##", "~####"],
}
# Text that resembles those values but is not PII.
HARD_NEGATIVE_TEMPLATES = [
    "~",
    "~",
    "~",
    "~ ~",
    "in ~",
    "the ~ Company",
    "~ ~ License",
    "New ~",
    "Version #.#",
    "in 20##",
    "page ##",
    "### items",
    "$##.##",
    "order ########",
    "####-##-##",
    "##:##",
    "19##-20##",
    "####",
    "commit " + "%" * 40,
    "dear friends",
    "the password is required",
    "a token of",
    "call us",
    'title = "~"',
    "size: ###",
    "the name is",
    "at home",
    "^^^",
    "#" * 16,
    "I",
    "A _",
    "~ ~ ~",
    "_._@_.com",
    "_##@_._.org",
    "1#.##.1##.##",
    "#### ####",
]
# A phone number followed by one of these or an IP address has too many digits to match its pattern.
TRAILING_DIGIT_TEMPLATES = ["#" * 16, "#" * 6, "####-##-##"]
PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "?": ascii_letters + digits,
    "^": ascii_uppercase,
}
# Common given names for `&`. `~` expands to a capitalized synthetic word, `_` to a lowercase one.
GIVEN_NAMES = """
    Ahmed Alice Ana Anna Carlos Chen Daniel David Elena Elizabeth Emma Fatima Hans James Jean
    Jennifer John José Juan Julia Laura Linda Luis Maria Marie Mary Michael Mohammed Paul Peter
    Pierre Priya Robert Sarah Sophie Susan Thomas William""".split()
SYLLABLES = [
    onset + rime for onset in "bdfgklmnprstvz" for rime in [*"aeiou", "an", "er", "ol"]
]
# Secrets already present in the passages must not be labelled as ordinary text.
SECRET_ASSIGNMENT_PATTERN = (
    r"""\b(?i:password|secret|token|api_key) ?[:=] ?["']?(\w{8,})"""
)
FILLER_TEMPLATES = [" _ _, _ _. ~ _", " the _ of _ and _", " _ is a _ to _.\nThe _"]
PLANTED_PER_PASSAGE, RUN_ON_SHARE = 2, 0.05

type Part = tuple[str, str | None]


class Example(NamedTuple):
    """A text and its PII spans as (kind, start, end), in code points with an exclusive end."""

    text: str
    spans: list[tuple[str, int, int]]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` examples, using the passages in order and then synthetic filler text."""
    random, examples = Random(seed), []
    for i in range(count):
        filler = "".join(random.choices(FILLER_TEMPLATES, k=5))
        passage = passages[i] if i < len(passages) else _fill(filler, random)
        words = re.finditer(
            rf"(?:{SECRET_ASSIGNMENT_PATTERN}\S*|\S+)\s*", f"{passage} "
        )
        chunks = [[(word[0], None)] for word in words]
        for _ in range(PLANTED_PER_PASSAGE):
            for mention in _generate_mentions(random):
                chunks.insert(random.randint(0, len(chunks)), [*mention, (" ", None)])
        examples.append(_assemble_example([part for chunk in chunks for part in chunk]))
    return examples


def _generate_mentions(random: Random) -> Iterator[list[Part]]:
    """Yield a PII value or hard negative in its context, followed by any repeat mentions."""
    kind, template, context = (
        _sample_ambiguous_phone_template
        if random.random() < RUN_ON_SHARE
        else _sample_mention_template
    )(random)
    (prefix, suffix), value = context.split("{}"), _fill(template, random)
    yield [(prefix, None), (value, kind), (suffix, None)]
    for _ in range(random.choice([0, 0, 0, 1, 1, 1, 2, 2, 4, 10])):
        variant = " ".join(value.split()[-2:]) if template.startswith("+") else value
        if template.endswith("~"):
            last_word = value.split()[-1]
            variant = random.choice(
                [
                    value,
                    last_word,
                    last_word,
                    last_word,
                    last_word.upper(),
                    f"{last_word}s",
                ]
            )
        yield [(random.choice(["", "", ". ", ".\n"]), None), (variant, kind)]


def _sample_mention_template(random: Random) -> tuple[str | None, str, str]:
    """Sample a kind (None for a hard negative), a value template and a context template."""
    kind = random.choice([*VALUE_TEMPLATES, *["name"] * 5, *[None] * 9])
    template = random.choice(VALUE_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES)
    has_context = kind and not (template.startswith("&") and random.random() < 0.7)
    return (
        kind,
        template,
        random.choice(CONTEXT_TEMPLATES[kind] if has_context else ["{}"]),
    )


def _sample_ambiguous_phone_template(random: Random) -> tuple[str, str, str]:
    """Sample templates for an international phone number whose end only the CRF can detect."""
    template = random.choice(
        [template for template in VALUE_TEMPLATES["phone"] if template.startswith("+")]
    )
    ip_template = ".".join(random.choices(["#", "##", "1##"], k=4))
    return (
        "phone",
        template,
        "{} "
        + _fill(
            random.choice([ip_template, random.choice(TRAILING_DIGIT_TEMPLATES)]),
            random,
        ),
    )


def _fill(template: str, random: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "~_":
            word = "".join(random.choices(SYLLABLES, k=random.randint(2, 4)))
            return word.title() if char == "~" else word
        return random.choice(
            GIVEN_NAMES if char == "&" else PLACEHOLDER_ALPHABETS.get(char, char)
        )

    return "".join(map(expand_placeholder, template))


def _assemble_example(parts: list[Part]) -> Example:
    text, spans = "", []
    for fragment, kind in parts:
        if kind:
            spans.append((kind, len(text), len(text) + len(fragment)))
        text += fragment
    spans += [
        ("secret", *match.span(1))
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
    ]
    return Example(text, sorted(set(spans)))
