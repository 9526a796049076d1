"""Synthetic training files for the tagger, with random fake secrets at known offsets."""

import re
import string
import uuid
from random import Random

from tallyhouse.llm.common.invented_prose import generate_sentence, word, words
from tallyhouse.llm.secrets.patterns import Secret

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Common setting names, publicly documented key prefixes, and assignment formats.
_SECRET_NAMES = (
    "password DB_PASS pwd passphrase client_secret api-key apiKey access_key auth_token credential"
).split()
_NON_SECRET_NAMES = (
    "host user name path timeout version request_id uuid commit checksum order".split()
)
_KEY_PREFIXES = "ghp_ github_pat_ glpat- sk- sk_live_ xoxb- AIza ASIA hf_".split()
_SETTING_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}: {}",
    '"{}": "{}",',
    "export {}='{}'",
    "--{}={}",
)

# Temporary delimiters around each secret, stripped when its span is recorded.
_OPEN, _CLOSE = "\x02", "\x03"


def generate_example_files(count: int = 500) -> tuple[list[bytes], list[list[Secret]]]:
    """Generate deterministic example texts and the byte spans of their secrets."""
    random = Random(0)
    texts, secrets = [], []
    for _ in range(count):
        text, spans = b"", []
        for index, part in enumerate(re.split(f"[{_OPEN}{_CLOSE}]", _file(random))):
            start, text = len(text), text + part.encode()
            if index % 2:
                spans.append(Secret("planted", start, len(text)))
        texts.append(text)
        secrets.append(spans)
    return texts, secrets


def _file(random: Random) -> str:
    kind = random.choices(("settings", "prose", "key"), (50, 46, 4))[0]
    if kind == "key":
        body = [
            _mark_secret(_random_string(random, _BASE64, 64, 64))
            for _ in range(random.randint(1, 4))
        ]
        return "\n".join(
            ["-----BEGIN PRIVATE KEY-----", *body, "-----END PRIVATE KEY-----"]
        )
    generate_line = _generate_setting if kind == "settings" else _generate_prose
    return "\n".join(generate_line(random) for _ in range(random.randint(1, 6)))


def _generate_setting(random: Random) -> str:
    if random.random() < 0.55:
        return random.choice(_SETTING_TEMPLATES).format(
            random.choice(_NON_SECRET_NAMES), _generate_hard_negative(random)
        )
    value = _mark_secret(random.choice((_generate_key, _generate_password))(random))
    variants = (
        random.choice(_SETTING_TEMPLATES).format(random.choice(_SECRET_NAMES), value),
        f"Authorization: {random.choice(('Bearer', 'Basic'))} {_mark_secret(_generate_key(random))}",
        f"postgres://{word(random)}:{value}@db.example.com:5432/{word(random)}",
    )
    return random.choices(variants, (8, 1, 1))[0]


def _generate_prose(random: Random) -> str:
    cue = random.choice(("password", "secret", "token", "key"))
    insertions = (
        _generate_setting(random),
        _mark_secret(_generate_key(random)),
        f"the {cue} is {_mark_secret(_generate_password(random))}",
        f"the {cue}{random.choice(('', ' is', ',', '.'))} {word(random)}",
        _generate_hard_negative(random),
    )
    parts = generate_sentence(random, most_words=8).split()
    parts.insert(
        random.randint(0, len(parts)), random.choices(insertions, (2, 3, 1, 2, 6))[0]
    )
    return " ".join(parts)


def _generate_key(random: Random) -> str:
    jwt_parts = [_random_string(random, _ALPHANUMERIC + "_-", 20, 60) for _ in range(3)]
    variants = (
        random.choice(_KEY_PREFIXES) + _random_string(random, _ALPHANUMERIC, 20, 48),
        _random_string(random, _ALPHANUMERIC, 24, 64),
        _random_string(random, _BASE64, 30, 60) + "=" * random.randint(0, 2),
        "eyJ{}.eyJ{}.{}".format(*jwt_parts),
    )
    return random.choices(variants, (4, 2, 2, 1))[0]


def _generate_password(random: Random) -> str:
    letters = _random_string(random, string.ascii_lowercase, 4, 10)
    variants = (
        f"{random.choice((letters, letters.title()))}{random.randrange(10_000)}",
        _random_string(random, _ALPHANUMERIC, 7, 20) + str(random.randrange(10)),
        f"{letters.title()}{random.randrange(10)}{random.choice('!#$%&*')}{random.randrange(100)}",
    )
    return random.choice(variants)


def _generate_hard_negative(random: Random) -> str:
    """Generate a non-secret value that could be mistaken for a secret."""
    a, b, c, d = (random.randrange(256) for _ in range(4))
    variants = (
        word(random),
        f"{word(random)}.{a}@mail{b}.example.org",
        f"{a}.{b}.{c}.{d}",
        f"+1 ({a}) 555-01{b % 100:02}",
        f"v{a}.{b}.{c}-rc{d}",
        f"20{a % 100:02}-03-14T10:{b % 60:02}:00Z",
        f"https://example.org/{'/'.join(words(random, 1, 4))}/{a}",
        f"get{''.join(words(random, 2, 5)).title()}By{word(random).title()}",
        f"{'_'.join(words(random, 2, 5))}_{a}",
        str(uuid.UUID(int=random.getrandbits(128))),
        _random_string(random, string.digits, 1, 19),
        _random_string(random, "0123456789abcdef", 6, 12),
    )
    return random.choice(variants)


def _random_string(
    random: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))


def _mark_secret(value: str) -> str:
    return f"{_OPEN}{value}{_CLOSE}"
