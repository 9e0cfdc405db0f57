"""Normalization of company names and addresses."""

from firmmatch.schemas import INQUIRY_FIELDS

# Legal form suffixes, which do not help identify a company.
LEGAL_FORMS = ("LTD", "LIMITED", "INC", "LLC", "PLC", "BV", "GMBH", "CORP", "CO")

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def has_alphanumeric(text: str) -> str:
    """Check whether the text contains a Unicode letter or decimal digit; false for null."""
    return f"coalesce({text} RLIKE r'[{_LETTER_OR_DIGIT}]', false)"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces. Other whitespace is not blank."""
    return f"coalesce(trim({text}) = '', true)"


def clean_text(text: str) -> str:
    """Normalize to uppercase, single-spaced alphanumeric words, or null if there are none."""
    return f"nullif(trim(regexp_replace(upper({text}), r'[^{_LETTER_OR_DIGIT}]+', ' ')), '')"


def spelling(text: str) -> str:
    """Normalize like ``clean_text``, but keep combining marks instead of splitting on them."""
    separators = rf"r'[^{_LETTER_OR_DIGIT}\p{{M}}]+'"
    return f"nullif(trim(regexp_replace(upper({text}), {separators}, ' ')), '')"


def fold_case_and_accents(text: str) -> str:
    """Apply a case- and accent-insensitive collation for comparisons, grouping and joins."""
    return f"collate({text}, 'UNICODE_CI_AI')"


def strip_legal_form(cleaned_name: str) -> str:
    """Remove the legal form suffix from a cleaned name, unless it is the only word."""
    return f"regexp_replace({cleaned_name}, ' (?:{'|'.join(LEGAL_FORMS)})$', '')"


def standardize_name(name: str) -> str:
    """Normalize a name for matching by cleaning it and removing its legal form."""
    return strip_legal_form(clean_text(name))


def standardize_postcode(postcode: str) -> str:
    """Clean the postcode and remove its spaces."""
    return f"replace({clean_text(postcode)}, ' ', '')"


def street_number(cleaned_street: str) -> str:
    """Extract the first all-digit token of a cleaned street line, or null if there is none."""
    return f"nullif(regexp_extract({cleaned_street}, '(?:^| )([0-9]+)(?: |$)', 1), '')"


def street_name(cleaned_street: str) -> str:
    """Return a cleaned street line without its street number, or null if nothing remains."""
    return f"nullif(trim(regexp_replace({cleaned_street}, '^(|.*? )[0-9]+(?: |$)', '$1')), '')"


def inquiry_id() -> str:
    """Hash the six raw inquiry fields to a 32-byte digest that distinguishes null from empty.

    As a grouping or join key, it is null-safe and keeps long names out of the shuffle.
    """
    return f"unhex(sha2(to_json(array({', '.join(INQUIRY_FIELDS)})), 256))"
