"""Java regex patterns, given names and alphabets for detecting and replacing PII."""

from __future__ import annotations

from dataclasses import dataclass

# Common given names by script and gender. A name's replacement is drawn from the same group.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Amelia Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Isabel Jane "
    "Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Mary Olivia Patricia Sarah Sofia Susan Ursula",
    (
        "latin",
        "male",
    ): "Andrew Antonio Bob Carlos Charles Daniel David George Henry Jacques James Javier John Joseph "
    "Juan Klaus Lukas Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    ("hangul", "female"): "미영 서연 서윤 수빈 영희 은정 지영 하은",
    ("hangul", "male"): "도윤 민준 서준 성호 영수 준호 지훈 철수",
}

# Pairs of character class and replacement alphabet. The first matching class is used.
ALPHABETS = (
    (r"\d", "0123456789"),
    ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφ"),
    (r"\p{IsHangul}", "고곽구권남노류문배백서손송신심안양오유전차한허홍황"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)


def _given_names_pattern(*scripts: str) -> str:
    return "|".join(
        name
        for (script, _), names in GIVEN_NAMES.items()
        if script in scripts
        for name in names.split()
    )


# Uncased scripts put no spaces around numbers, so their letters do not count as word characters.
_WORD_CHARS = r"\p{Ll}\p{Lu}\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9a-fA-F]{1,4}"
_KEY_PREFIX = "AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|sk_live_|sk-"
_KEY_LABEL = (
    r"""(?i:token|secret|password|passwd|key)["']?\x20{0,2}[:=]\x20{0,2}["']?"""
)
_TITLE = r"(?:Mrs|Mr|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sra|Sr)\.?\x20"
_CASED_GIVEN = _given_names_pattern("latin", "cyrillic", "greek")
_GIVEN = rf"(?:{_CASED_GIVEN})\x20"
_SURNAME = r"(?:\p{Lu}'|Ma?c(?=\p{Lu}))?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_KOREAN_GIVEN = _given_names_pattern("hangul")
_GENDERED_ENDING = "(?:ов|ев|ин)а?|ский|ская|ος|ου|ης"
_FULL_NAME = rf"(?=\p{{Lu}})(?:{_TITLE}(?:{_GIVEN})?|{_GIVEN}){_SURNAME}"
_IBAN_COUNTRY = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
_STREET_TYPE = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive"

GIVEN_NAME = (
    rf"(?:{_given_names_pattern('latin', 'cyrillic', 'greek', 'hangul')})(?!\p{{L}})"
)


@dataclass(frozen=True)
class EntityKind:
    """Matching rules for one PII entity type.

    ``form`` matches a full mention. ``head`` and ``tail`` match a prefix and suffix that only indicate its type;
    the body between them identifies the entity. ``identity`` sets how bodies are compared: by digits only
    (``digits``), case-insensitively (``caseless``) or verbatim (``exact``). ``context`` is a lookaround that must
    match at the start of a mention. A ``short`` form only counts if the same text also mentions the entity in full.
    """

    name: str
    form: str
    identity: str
    head: str = ""
    tail: str = ""
    context: str = ""
    short: str = ""


ENTITY_KINDS = (
    EntityKind(
        "email",
        rf"[{_WORD_CHARS}_][{_WORD_CHARS}._%+'-]{{0,63}}+@(?:[{_WORD_CHARS}-]{{1,63}}+\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,24}}",
        "caseless",
        tail=r"\.[^.]+",
    ),
    EntityKind(
        "ipv4",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        "exact",
        context=r"(?=\d)(?<!\d\.)",
    ),
    EntityKind(
        "ipv6",
        rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{1,5}}:(?:{_HEXTET}:){{0,4}}){_HEXTET}",
        "caseless",
    ),
    EntityKind(
        "mac_address", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?!:\p{XDigit})", "caseless"
    ),
    EntityKind(
        "iban",
        rf"(?:{_IBAN_COUNTRY})\d\d\x20?[A-Z\d]{{4}}(?:\x20?\d){{7,22}}",
        "digits",
        head=r"..\d\d",
        context=r"(?=[A-Z]{2}\d)",
    ),
    EntityKind(
        "card",
        r"\d{4}(?:[\x20-]?\d{4}){3}|3[47]\d\d[\x20-]?\d{6}[\x20-]?\d{5}",
        "digits",
        r"\d\d",
        r"\d",
    ),
    EntityKind("national_id", r"\d{3}-\d\d-\d{4}|\d{6}-[1-4]\d{6}", "digits"),
    EntityKind(
        "phone",
        r"(?:\+?1[\x20.-]?)?(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}"
        r"|\+\d{1,3}[\x20.-]?(?:\(\d{1,4}\)|\d{1,4})(?:[\x20.-]?\d){6,9}"
        r"|0\d{1,2}-\d{3,4}-\d{4}",
        "digits",
        head=r"\+?1(?=(?:\D*\d){10}$)|\+\d{1,3}(?=\D)|\+\d\d|0",
    ),
    EntityKind(
        "street_address",
        rf"\d{{1,5}}\x20(?:\p{{Lu}}\p{{Ll}}{{1,30}}\x20){{1,3}}(?:{_STREET_TYPE})",
        "caseless",
        tail=rf"\x20(?:{_STREET_TYPE})",
    ),
    EntityKind(
        "name",
        f"{_FULL_NAME}|[강김박윤이임장정조최](?:{_KOREAN_GIVEN})",
        "caseless",
        head=rf"(?:{_CASED_GIVEN})\z|(?:{_TITLE})?(?:{_GIVEN})?",
        tail=f"(?<=..)(?:{_GENDERED_ENDING})|{_KOREAN_GIVEN}",
        short=_SURNAME,
    ),
    EntityKind(
        "access_key", rf"(?:{_KEY_PREFIX})[\w-]{{16,}}+", "exact", head=_KEY_PREFIX
    ),
    EntityKind(
        "secret",
        r"[\w+/=-]{8,}+",
        "exact",
        context=rf"(?=[A-Za-z_+/-]{{0,64}}+\d)(?<={_KEY_LABEL})",
    ),
    EntityKind(
        "private_key",
        r"[A-Za-z0-9+/=\r\n]{32,}+",
        "exact",
        context=r"(?<=PRIVATE\x20KEY-----\n)",
    ),
)

# Mention boundaries. No mention starts with a space or a plain lowercase word, so most positions in
# a text are rejected before any entity pattern is tried.
MENTION_START = rf"(?<![a-z])(?![a-z]*+\x20)(?<![{_WORD_CHARS}])"
MENTION_END = f"(?![{_WORD_CHARS}])"
FULL_FORMS = "|".join(f"{kind.context}(?:{kind.form})" for kind in ENTITY_KINDS)
MENTION = f"{MENTION_START}(?:{FULL_FORMS}){MENTION_END}"

# Matches a line consisting of a person's full name and captures the name without its title.
NAMED_PERSON = f"(?m)^(?={_FULL_NAME}$)(?:{_TITLE})?(.+)"
