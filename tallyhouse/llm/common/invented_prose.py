"""Synthetic sentences used as neutral filler text in the taggers' seed training examples."""

from random import Random

# Common English, German, French and Spanish stop words, and syllables for building longer words.
_SHORT_WORDS = (
    "the of and to in a is it for was der die und ein le la les et un el que y".split()
)
_SYLLABLES = (
    "an ber con de é en for ing is lich ló ment mi ou per ra re sch st ta tion ü ve"
).split()


def word(rng: Random) -> str:
    """Generate a random lowercase word."""
    if rng.random() < 0.35:
        return rng.choice(_SHORT_WORDS)
    return "".join(rng.choices(_SYLLABLES, k=1 + int(rng.expovariate(0.6))))


def words(rng: Random, min_words: int, max_words: int) -> list[str]:
    """Generate between ``min_words`` and ``max_words`` random words, inclusive."""
    return [word(rng) for _ in range(rng.randint(min_words, max_words))]


def generate_sentence(rng: Random, most_words: int = 22) -> str:
    """Generate a random sentence with occasional commas, capitalized words and numbers."""
    formatters = (str, str.capitalize, "{},".format, lambda _: str(rng.randrange(2030)))
    tokens = [
        rng.choices(formatters, (84, 6, 8, 2))[0](token)
        for token in words(rng, 0, most_words)
    ]
    punctuation = rng.choices(".?!", (90, 6, 4))[0]
    return " ".join([word(rng).capitalize(), *tokens]).rstrip(",") + punctuation
