"""Synthetic credentials and hard negatives in prose, code and configuration, for training the secret tagger."""

import string
from collections.abc import Iterator

from matchflow.llm.synthetic import ALPHANUMERIC, HEX, SyntheticTextGenerator

_BASE64 = ALPHANUMERIC + "+/"
_BASE64_URL = ALPHANUMERIC + "-_"

# Config keys that hold a secret, and config keys that do not.
_SECRET_NAMES = (
    *(
        "password",
        "passwd",
        "pwd",
        "db_pass",
        "passphrase",
        "secret",
        "client_secret",
        "token",
        "auth_token",
    ),
    *(
        "api_key",
        "apikey",
        "access_key",
        "secret_key",
        "signing_key",
        "credentials",
        "x-api-key",
    ),
)
_NON_SECRET_NAMES = (
    *("id", "request_id", "trace_id", "uuid", "commit", "build"),
    *("checksum", "etag", "version", "name", "path"),
)
_ASSIGNMENT_TEMPLATES = (
    "{}=§",
    "{} = §",
    "{}: §",
    '{} = "§"',
    "{}='§'",
    '"{}": "§",',
    "export {}=§",
    "--{} §",
    '{} => "§";',
)
# Templates whose value is always a secret, and templates whose random-looking value is not. § marks the value.
_PASSWORD_TEMPLATES = (
    "postgres://{}:§@db.{}.org/main",
    "https://{}:§@{}.com",
    "curl -u {}:§ {}.net",
    "the password is §",
)
_TOKEN_TEMPLATES = (
    "Authorization: Bearer §",
    "Authorization: Basic §",
    "https://{}.com/{}?key=§",
    "my api key is §",
)
_NON_SECRET_TEMPLATES = (
    "https://{}.com/{}/§",
    'src="data:image/png;base64,§"',
    "commit §",
    "/var/{}/§.log",
    "sha256-§",
)


def _generate_vendor_key(make: SyntheticTextGenerator) -> str:
    """Generate a key that is identifiable by its format alone, regardless of context."""
    return make.choice(
        (
            make.choice(("ghp_", "gho_", "npm_", "hf_"))
            + make.characters(ALPHANUMERIC, 34, 36),
            make.choice(("sk_live_", "rk_live_", "sk-"))
            + make.characters(ALPHANUMERIC, 24, 48),
            make.digits("xoxb-###########-############-", "xoxp-############-")
            + make.characters(ALPHANUMERIC, 24),
            "glpat-" + make.characters(_BASE64_URL, 20),
            ".".join(
                prefix + make.characters(_BASE64_URL, 20, 50)
                for prefix in ("eyJ", "eyJ", "")
            ),
        )
    )


def _generate_random_value(make: SyntheticTextGenerator) -> str:
    alphabet = make.choice(
        (
            ALPHANUMERIC,
            HEX,
            HEX.upper(),
            _BASE64,
            string.ascii_uppercase + string.digits,
        )
    )
    return make.characters(alphabet, 16, 48) + (
        make.choice(("", "=", "==")) if alphabet == _BASE64 else ""
    )


def _generate_password(make: SyntheticTextGenerator) -> str:
    word_based = (
        make.name().title()
        + make.choice(("", "", "_", "-", "#", "$"))
        + make.digits("##", "####", "#x#")
    )
    return make.choice(
        (
            word_based + make.choice(("", "!")),
            make.characters(ALPHANUMERIC * 2 + "!#$%&*", 8, 20),
        )
    )


def _generate_identifier(make: SyntheticTextGenerator) -> str:
    return make.choice(
        (
            "-".join(make.characters(HEX, size) for size in (8, 4, 4, 4, 12)),
            _generate_random_value(make),
        )
    )


def _generate_placeholder(make: SyntheticTextGenerator) -> str:
    name = make.choice(_SECRET_NAMES).upper()
    return make.choice(
        (
            f"${{{name}}}",
            f"<your {name.lower()}>",
            f"os.getenv({name})",
            "None",
            "null",
            "********",
        )
    )


def _generate_code_symbol(make: SyntheticTextGenerator) -> str:
    """Generate a source code symbol, such as a variable, class, function call or type."""
    words = [make.name()[: make.randint(3, 8)] for _ in range(make.randint(1, 4))]
    words[0] += make.choice(("", "", "", "8", "64", "4j"))
    styles = (
        "_".join(words),
        "_".join(words).upper(),
        ".".join(words),
        "-".join(words).title(),
    )
    return make.choice((*styles, "".join(map(str.title, words)))) + make.choice(
        ("", "", "", "()", "[str]")
    )


def _generate_assignment(make: SyntheticTextGenerator, names: tuple[str, ...]) -> str:
    return make.choice(_ASSIGNMENT_TEMPLATES).format(
        make.choice((str.lower, str.upper))(make.choice(names))
    )


def _place(make: SyntheticTextGenerator, templates: tuple[str, ...]) -> str:
    return make.choice(templates).format(make.name(), make.name())


def _generate_pem_block(make: SyntheticTextGenerator, label: str) -> tuple[str, str]:
    lines = [make.characters(_BASE64, 64) for _ in range(make.randint(1, 4))] + [
        make.characters(_BASE64, 8, 60)
    ]
    return f"-----BEGIN {label}-----\n§\n-----END {label}-----", "\n".join(lines)


def _generate_secret(make: SyntheticTextGenerator) -> tuple[str, str]:
    """Generate a template and the secret to insert into it."""
    return make.choices(
        (
            ("§", _generate_vendor_key(make)),
            (
                _generate_assignment(make, (*_SECRET_NAMES, make.name())),
                _generate_vendor_key(make),
            ),
            (
                _generate_assignment(make, _SECRET_NAMES),
                make.choice((_generate_random_value, _generate_password))(make),
            ),
            (_place(make, _PASSWORD_TEMPLATES), _generate_password(make)),
            (
                _place(make, _TOKEN_TEMPLATES),
                make.choice((_generate_random_value, _generate_vendor_key))(make),
            ),
            _generate_pem_block(make, make.choice(("PRIVATE KEY", "RSA PRIVATE KEY"))),
        ),
        weights=(3, 1, 6, 2, 2, 1),
    )[0]


def _generate_hard_negative(make: SyntheticTextGenerator) -> tuple[str, str]:
    """Generate a template and a non-secret value, one of which misleadingly suggests a secret."""
    return make.choices(
        (
            (_generate_assignment(make, _NON_SECRET_NAMES), _generate_identifier(make)),
            (
                _generate_assignment(make, (make.name(), "user")),
                make.choice((make.name(), make.digits("####", "#.##.#"))),
            ),
            (_generate_assignment(make, _SECRET_NAMES), _generate_placeholder(make)),
            (_place(make, _NON_SECRET_TEMPLATES), _generate_identifier(make)),
            (
                f"{make.choice(_SECRET_NAMES)} {make.choice(('', 'is '))}§",
                make.prose(3),
            ),
            (
                "§",
                make.digits(
                    "################",
                    "###.##.###.#",
                    "+# (###) ###-####",
                    f"{make.name()}.##@mail#.org",
                ),
            ),
            _generate_pem_block(make, make.choice(("PUBLIC KEY", "CERTIFICATE"))),
            (
                make.choice(
                    (
                        "§",
                        _generate_assignment(
                            make,
                            ("key", f"{make.name()}_key", _generate_code_symbol(make)),
                        ),
                    )
                ),
                _generate_code_symbol(make),
            ),
            ("§", make.choice("_-=*#.~\n") * make.randint(3, 30)),
        ),
        weights=(4, 2, 2, 3, 2, 2, 1, 4, 1),
    )[0]


def examples(make: SyntheticTextGenerator, count: int) -> Iterator[tuple[str, range]]:
    """Yield short texts with the character range of the inserted secret. About half are negatives (empty range)."""

    def generate_context() -> str:
        if make.random() < 0.75:
            return make.choice((str, str, str, str.title, str.upper))(make.prose(14))
        template, value = _generate_hard_negative(make)
        return template.replace("§", value)

    for _ in range(count):
        is_secret = make.random() < 0.5
        separator = make.choice(" \n")
        template, value = (
            _generate_secret(make) if is_secret else _generate_hard_negative(make)
        )
        prefix, suffix = template.split("§")
        before = generate_context() + separator + prefix
        yield before + value + suffix + separator + generate_context(), range(
            len(before), len(before) + len(value) * is_secret
        )
