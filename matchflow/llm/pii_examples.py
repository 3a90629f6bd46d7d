"""Synthetic PII values and hard negatives for training the span classifier."""

import string
from collections.abc import Callable, Iterator

from matchflow.llm.pii_formats import iban_remainder, passes_luhn
from matchflow.llm.spans import Span
from matchflow.llm.synthetic import HEX, SyntheticTextGenerator

# Context phrases that precede each kind of PII, and phrases that precede a non-PII number.
_PII_PREFIXES = {
    "email": ("email", "E-mail:", "contact", "write to", "mail me:", "correo"),
    "ip": ("IP", "host", "client address", "logged in from", "server at"),
    "card": (
        "card",
        "credit card number",
        "Visa",
        "Mastercard:",
        "debit card no.",
        "carte",
        "tarjeta",
        "Kreditkarte",
    ),
    "phone": (
        "call",
        "Phone:",
        "tel.",
        "mobile",
        "call me on",
        "fax",
        "cell",
        "Telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": (
        "SSN",
        "ssn:",
        "social security number",
        "social security no. is",
        "taxpayer id",
    ),
    "iban": ("IBAN", "bank account", "transfer to", "Konto"),
    "birthdate": (
        "born",
        "born on",
        "DOB:",
        "date of birth",
        "birthday is",
        "geboren am",
        "date de naissance",
    ),
}
_NON_PII_PREFIXES = (
    *(
        "order",
        "invoice no.",
        "ISBN",
        "version",
        "serial number",
        "tracking id",
        "ticket",
        "build",
        "SKU",
        "ref.",
    ),
    *(
        "total",
        "price:",
        "published",
        "updated on",
        "timestamp",
        "part",
        "pages",
        "product code",
    ),
)


def _generate_card_digits(make: SyntheticTextGenerator, valid: bool) -> str:
    payload = make.digits(
        "4##############", "5##############", "37############", "6011###########"
    )
    return make.choice(
        [
            payload + digit
            for digit in string.digits
            if passes_luhn(payload + digit) == valid
        ]
    )


def _format_in_groups_of_four(text: str, separator: str) -> str:
    return separator.join(text[start : start + 4] for start in range(0, len(text), 4))


def _generate_card(make: SyntheticTextGenerator, valid: bool) -> str:
    digits = _generate_card_digits(make, valid)
    separator = make.choice(("", "", " ", "-", ".", "_", " - "))
    if len(digits) == 15:
        return separator.join([digits[:4], digits[4:10], digits[10:]])
    return _format_in_groups_of_four(digits, separator)


def _generate_iban(make: SyntheticTextGenerator, valid: bool) -> str:
    country = make.choice(("DE", "FR", "ES", "GB", "NL"))
    account = make.characters(string.digits, 14, 23)
    checksum = 98 - iban_remainder(f"{country}00{account}")
    return _format_in_groups_of_four(
        f"{country}{checksum if valid else (checksum + 7) % 97:02d}{account}",
        make.choice(("", " ")),
    )


def _generate_email(make: SyntheticTextGenerator) -> str:
    at, dot = make.choice(
        (
            ("@", "."),
            (" @ ", "."),
            (" [at] ", " [dot] "),
            ("(at)", "."),
            (" at ", " dot "),
        )
    )
    user = make.choice(
        (make.name(), f"{make.name()}.{make.name()}", make.name() + make.digits("##"))
    )
    return f"{user}{at}{make.name()}{dot}{make.choice(('com', 'org', 'net', 'de', 'fr', 'edu'))}"


def _generate_ip(make: SyntheticTextGenerator) -> str:
    if make.random() < 0.5:
        return make.choice((".", "[.]", "(.)", " dot ")).join(
            str(make.randrange(256)) for _ in range(4)
        )
    groups = [make.characters(HEX, 2, 4) for _ in range(7)]
    return "2001:" + make.choice(
        (":".join(groups), f"{groups[0]}::{groups[1]}:{groups[2]}")
    )


def _generate_date(make: SyntheticTextGenerator) -> str:
    year = make.randint(1930, 2029)
    month = make.randint(1, 12)
    day = make.randint(1, 28)
    return make.choice(
        (
            f"{year}-{month:02d}-{day:02d}",
            f"{month}/{day}/{year}",
            f"{day:02d}.{month:02d}.{year}",
        )
    )


type _Maker = Callable[[SyntheticTextGenerator], str]

# Values identifiable as PII by format alone.
_UNAMBIGUOUS_GENERATORS: list[tuple[str, _Maker]] = [
    ("email", _generate_email),
    ("ip", _generate_ip),
    ("card", lambda make: _generate_card(make, valid=True)),
    (
        "phone",
        lambda make: make.digits(
            "(###) ###-####", "###-###-####", "###.###.####", "(###)###-####"
        ),
    ),
    (
        "phone",
        lambda make: make.digits(
            "+# (###) ###-####",
            "+## ## ########",
            "+## # ## ## ## ##",
            "+## ###/######",
        ),
    ),
    (
        "ssn",
        lambda make: make.digits(
            "1##-##-####", "2##-##-####", "4##-##-####", "5##-##-####"
        ),
    ),
    ("iban", lambda make: _generate_iban(make, valid=True)),
]
# Values that count as PII only after a matching context prefix.
_AMBIGUOUS_GENERATORS: list[tuple[str, _Maker]] = [
    ("card", lambda make: _generate_card(make, valid=False)),
    (
        "phone",
        lambda make: make.digits(
            "##########", "###-####", "0### #######", "0# ## ## ## ##", "### ### ####"
        ),
    ),
    ("ssn", lambda make: make.digits("1########", "3########", "4## ## ####")),
    ("birthdate", _generate_date),
]
_NON_PII_GENERATORS: list[_Maker] = [
    lambda make: make.digits(
        "978-#-###-#####-#", "97###########", "1#########", "19##-20##"
    ),
    lambda make: make.digits(
        "#.#######", "###.#######", "(###.#######)", "##.##########", "#######.##"
    ),
    lambda make: make.digits(
        "# ### ### ###", "## ## ## ## ## ##", "####-######", "#######", "##.##.####"
    ),
    lambda make: make.digits(
        "1#:3#:0#", "0#:1#:2#:##", "#:##:##", "9##.#.###.##", "#.##.9##.#"
    ),
    lambda make: _generate_iban(make, valid=False),
    lambda make: f"{make.name()} @ {make.digits('#.##', '##.##')}",
    lambda make: f"@{make.name()} {make.choice(('look', 'more', 'available'))} at {make.name()}.com",
]


def examples(
    make: SyntheticTextGenerator, count: int
) -> Iterator[tuple[str, Span | None]]:
    """Yield short texts containing one synthetic value each, with its span if it is PII and ``None`` otherwise."""
    for _ in range(count):
        if is_pii := make.random() < 0.5:
            is_unambiguous = make.random() < 0.55
            kind, generator = make.choice(
                _UNAMBIGUOUS_GENERATORS if is_unambiguous else _AMBIGUOUS_GENERATORS
            )
            prefix = (
                ""
                if is_unambiguous and make.random() < 0.6
                else make.choice(_PII_PREFIXES[kind])
            )
        else:
            generator = make.choice(
                [
                    *_NON_PII_GENERATORS,
                    *(generator for _, generator in _AMBIGUOUS_GENERATORS * 2),
                ]
            )
            prefix = make.choice(("", make.choice(_NON_PII_PREFIXES)))
        before = f"{make.prose(8)} {prefix}".strip() + " "
        value = generator(make)
        text = f"{before}{value}{make.choice(('', '', '.', ',', '!'))} {make.prose(8)}"
        yield text, (
            Span(kind, len(before), len(before) + len(value), False) if is_pii else None
        )
