"""Synthetic web pages with line-level labels, used to train the line model on common boilerplate.

They also provide transitions between content and boilerplate, which document-level labels cannot.
"""

from random import Random

from tallyhouse.llm.common.invented_prose import generate_sentence, words

# Typical menu entries and notices of web pages.
_MENU_ENTRIES = (
    "Home About Contact News Blog Shop Search Login Help FAQ Menu Sitemap Next".split()
)
_NOTICES = (
    "Copyright {year} {name}. All rights reserved.",
    "© {year} {name}",
    "We use cookies to improve your experience. Accept cookies",
    "Subscribe to our newsletter!",
    "Privacy Policy | Terms of Use",
    "Please enable JavaScript to view this page.",
    "Advertisement",
    "Posted by {name} on 03/14/{year} at 10:42",
)


def generate_example_pages(n_pages: int = 400) -> tuple[list[bytes], list[bool]]:
    """Generate deterministic page texts and a flag per line indicating whether it is content."""
    rng = Random(0)
    pages = [_generate_page(rng) for _ in range(n_pages)]
    texts = ["\n".join(line for line, _ in page).encode() for page in pages]
    return texts, [is_content for page in pages for _, is_content in page]


def _generate_page(rng: Random) -> list[tuple[str, bool]]:
    header, footer = (
        [
            (_generate_boilerplate(rng), False)
            for _ in range(rng.choice((0, 0, 1, 2, 5)))
        ]
        for _ in range(2)
    )
    body = [(_generate_paragraph(rng), True) for _ in range(rng.randint(not header, 7))]
    return header + body + footer


def _generate_paragraph(rng: Random) -> str:
    text = " ".join(generate_sentence(rng) for _ in range(rng.choice((1, 1, 2, 4, 8))))
    return text if rng.random() < 0.85 else text[:-1].lower()


def _generate_boilerplate(rng: Random) -> str:
    match rng.choice(
        ("menu", "notice", "tags", "shouting", "symbols", "echo", "numbers")
    ):
        case "menu":
            entries = rng.sample(_MENU_ENTRIES, rng.randint(1, 9))
            return rng.choice((" | ", " > ", " - ", "  ")).join(entries)
        case "notice":
            name = " ".join(words(rng, 1, 2)).title()
            return rng.choice(_NOTICES).format(year=rng.randint(1995, 2030), name=name)
        case "tags":
            return rng.choice((" | ", " / ", " * ")).join(words(rng, 3, 50))
        case "shouting":
            return rng.choice((" ", "! ", "!!! ")).join(words(rng, 4, 50)).upper()
        case "symbols":
            noise = (rng.choice("#*$%&<>") * rng.randint(1, 4) for _ in range(50))
            return " ".join(map(str.__add__, words(rng, 2, 50), noise))
        case "echo":
            return " ".join(sorted(words(rng, 1, 6) * rng.randint(3, 12)))
        case _:
            return " ".join(
                str(rng.randrange(10_000)) for _ in range(rng.randint(2, 40))
            )
