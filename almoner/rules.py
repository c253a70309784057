"""Configuration for the migration's business rules.

Every job takes a :class:`Rules`. The defaults match the existing legacy system;
:func:`load_rules` overrides any subset of them from a JSON file.
"""

from __future__ import annotations

import json
import typing
from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass, replace
from pathlib import Path
from typing import Any


@dataclass(frozen=True)
class CodeRule:
    """A predicate on a contact's concatenated codes. An empty list imposes no condition."""

    all_of: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()


# Codes of the churches whose council is addressed through its secretariat.
SECRETARIAT_CODES = ("K05", "K08", "K09", "K12", "K13", "K14", "K15", "K22")

# Code rules per contact segment. WAKORD is a false match: two adjacent codes that contain KOR.
SEGMENTS = {
    "household_head": CodeRule(any_of=("SYM", "SY1", "SSE", "SYE"), none_of=("SYH",)),
    "household_member": CodeRule(all_of=("SYH",), none_of=("OPA",)),
    "organisation": CodeRule(all_of=("TGN",)),
    "diaconie": CodeRule(all_of=("KDI",)),
    "secretariaat": CodeRule(
        all_of=("KOR",), any_of=SECRETARIAT_CODES, none_of=("KDI", "WAKORD")
    ),
    "scriba": CodeRule(all_of=("KOR",), none_of=(*SECRETARIAT_CODES, "KDI", "WAKORD")),
    "no_mail": CodeRule(all_of=("OPA",)),
}

# Maps legacy titles to CRM titles.
TITLES = {
    "Stg.": "Stichting",
    "Red.": "Redactie",
    "Ver.": "Vereniging",
    "Diaconie": "",
    "Diakonie": "",
    "Dhr./mw.": "Dhr./Mw.",
    "Dhr./mw": "Dhr./Mw.",
}

# Maps each journal to the CRM payment instrument for its postings.
PAYMENT_INSTRUMENTS = {
    "POSTBK": "Bank",
    "ABN-AM": "Bank",
    "INKOOP": "Bank",
    "KAS": "Kas",
}


@dataclass(frozen=True)
class ContactRules:
    """Rules for selecting and cleaning the contacts to migrate."""

    lowest_id: int = 35
    highest_id: int = 100_000_000
    phone_slots: int = 6
    email_slots: int = 6
    bank_slots: int = 5
    origin: str = "legacy"
    extra_origin: str = "legacy extra"
    extra_code: str = "AGP"
    # Sentinel first name that clerks entered to stop a contact being treated as household head.
    not_a_head_marker: str = "geenSYHhoofdadres"
    # A person with this title keeps both parts of the household's double surname.
    double_surname_title: str = "Mw."
    country_list: str = "002"
    default_editor_id: int = 1
    titles: Mapping[str, str] = field(default_factory=TITLES.copy)
    segments: Mapping[str, CodeRule] = field(default_factory=SEGMENTS.copy)
    # Segments whose name is appended in brackets to the last name. The first match is used.
    role_segments: tuple[str, ...] = ("diaconie", "secretariaat", "scriba")
    # Sources whose prepared contacts get CRM dates and log rows.
    history_sources: tuple[str, ...] = ("legacy", "extra")
    entity_table: str = "crm_contact"
    iban_reference_type_id: int = 872
    primary_phone_type_id: int = 1
    mobile_phone_type_id: int = 2
    # Matches the prefix of a Dutch mobile number.
    mobile_pattern: str = r"\A *(0|\+31 ?|0031 ?)6"

    def __post_init__(self) -> None:
        if not 1 <= self.bank_slots <= 9:
            raise ValueError(
                "bank_slots must be 1 to 9: an account id ends in its slot's digit"
            )


@dataclass(frozen=True)
class NoteRules:
    """Rules for identifying, decoding and numbering note files."""

    file_pattern: str = r"NT([0-9]{1,18})\.VNB"
    skipped_files: tuple[str, ...] = ("NT005126.VNB",)
    code_page: str = "cp437"
    contact_owner_type: str = "ass"
    placeholder_text: str = "eerste notitie"
    id_offset: int = 20_000


@dataclass(frozen=True)
class MandateRules:
    """Rules for converting direct-debit agreements to mandates."""

    default_account: str = "8100"
    default_signature_date: str = "2009-11-01"
    collection_day: int = 26
    holder_iban_width: int = 18

    def __post_init__(self) -> None:
        if not 1 <= self.collection_day <= 28:
            raise ValueError(
                "collection_day must be 1 to 28, so that every month has it"
            )


@dataclass(frozen=True)
class LedgerRules:
    """Rules for selecting donation postings and mapping them to the CRM format."""

    income_prefix: str = "8"
    memo_journal: str = "MEMO"
    cash_journal: str = "KAS"
    purchase_journal: str = "INKOOP"
    # A purchase counts as income only if it contains an allowed phrase and no denied phrase.
    allowed_phrases: tuple[str, ...] = (
        "Teveel",
        "Corr.",
        "Coll.",
        "corri",
        "Ontv.",
        "erug",
        "voetjes",
        "Gift Bri",
        "Overgem.",
        "Onvoldoende",
        "Acceptgiro",
        "Dubbele",
        "machtiging",
        "Groep 2x",
    )
    denied_phrases: tuple[str, ...] = (
        "tbv",
        "t.b.v.",
        "Saldo ontv. giften",
        "L voor E",
    )
    # Ranges of retired accounts to remap, as (first, last, target account).
    account_folds: tuple[tuple[str, str, str], ...] = (
        ("8010", "8079", "8100"),
        ("8081", "8081", "8080"),
        ("8092", "8092", "8090"),
        ("8111", "8115", "8090"),
        ("8116", "8117", "8100"),
        ("8120", "8120", "8100"),
        ("8420", "8420", "8100"),
        ("8440", "8440", "8100"),
        ("8540", "8540", "8100"),
        ("8590", "8590", "8100"),
        ("8700", "8700", "8100"),
    )
    payment_instruments: Mapping[str, str] = field(
        default_factory=PAYMENT_INSTRUMENTS.copy
    )
    direct_debit_journal: str = "POSTBK"
    direct_debit_method: str = "P"
    direct_debit_bank_code: str = "G01010"
    direct_debit_instrument: str = "SEPA DD One-off Transaction"
    # Contact keys that map to a different CRM id: the anonymous donor and the empty key.
    contact_remaps: Mapping[str, int] = field(
        default_factory=lambda: {"0000001": 2, "": 1}
    )
    rows_per_export_file: int = 20_000
    reversal_days: int = 56
    booking_delay_days: int = 3


@dataclass(frozen=True)
class IgnoreRule:
    """Marks a bank line as a non-donation, with ``reason``, if ``column`` contains ``pattern``."""

    reason: str
    column: str
    pattern: str


@dataclass(frozen=True)
class MatchProfile:
    """The minimum payer-to-contact name similarity, and the contact types to exclude."""

    min_score: float
    skipped_types: tuple[str, ...] = ()


@dataclass(frozen=True)
class BankRules:
    """Rules for parsing and filtering bank mutations and matching them to contacts."""

    receiving_kind: str = "GeldOntvangen"
    spending_kind: str = "GeldUitgegeven"
    payment_instrument_id: int = 5
    # Java regexes for the bank's description text; group 1 captures the value. Word boundaries are
    # written as lookarounds, because Java's \b treats accented letters as word characters.
    filler_pattern: str = r" NONREF\z"
    iban_pattern: str = r"([A-Z]{2}[0-9]{2}[A-Z0-9]*)(?!\w)"
    bic_pattern: str = r"(?<!\w)([A-Z]{6}[A-Z0-9]{2})(?!\w)"
    contact_pattern: str = r"(?<!\w)[0-9]8[01][0-9]0000([0-9]{7})0"
    name_pattern: str = r"(?<!\w)[A-Z]{6}[A-Z0-9]{2}( .*)\z"
    batch_count_pattern: str = r"TOTAAL ([0-9]{1,9}) POSTEN"
    ignore_rules: tuple[IgnoreRule, ...] = (
        IgnoreRule("not_income", "purpose", r"^[^8]"),
        IgnoreRule("batch_total", "description", r"TOTAAL [0-9]* POSTEN"),
    )
    automatic: MatchProfile = MatchProfile(min_score=0.85, skipped_types=("Household",))
    manual: MatchProfile = MatchProfile(min_score=0.4)
    # No contribution is created below this score, regardless of the automatic profile.
    creation_threshold: float = 0.7
    suggested_contacts: int = 10
    manual_probability: float = 0.5
    ignore_probability: float = 0.1
    default_financial_type_id: int = 1
    # Maps transaction, campaign or account columns to contribution fields.
    propagated_columns: Mapping[str, str] = field(
        default_factory=lambda: {"campaign_id": "campaign_id", "name_id": "custom_14"}
    )


@dataclass(frozen=True)
class Rules:
    """Top-level configuration that groups all rule sets."""

    contacts: ContactRules = field(default_factory=ContactRules)
    notes: NoteRules = field(default_factory=NoteRules)
    mandates: MandateRules = field(default_factory=MandateRules)
    ledger: LedgerRules = field(default_factory=LedgerRules)
    bank: BankRules = field(default_factory=BankRules)


DEFAULT_RULES = Rules()


def load_rules(path: str | Path) -> Rules:
    """Return the default rules with overrides from a JSON file structured like :class:`Rules`."""
    return override_rules(json.loads(Path(path).read_text(encoding="utf-8")))


def override_rules(overrides: Mapping[str, Any]) -> Rules:
    """Return the default rules with overrides applied. Lists and maps are replaced, not merged."""
    return _convert_setting(overrides, Rules, DEFAULT_RULES)


def _convert_setting(value: Any, target_type: Any, default: Any = None) -> Any:
    """Convert a JSON value to the target type, rejecting unknown settings and type mismatches."""
    if is_dataclass(target_type):
        field_types = typing.get_type_hints(target_type)
        if unknown_keys := sorted(set(_require_type(value, dict)) - set(field_types)):
            raise ValueError(
                f"{target_type.__name__} has no setting {', '.join(unknown_keys)}"
            )
        settings = {
            name: _convert_setting(
                item, field_types[name], getattr(default, name, None)
            )
            for name, item in value.items()
        }
        return replace(default, **settings) if default else target_type(**settings)
    container = typing.get_origin(target_type)
    type_args = typing.get_args(target_type)
    if container is tuple:
        return tuple(
            _convert_setting(item, type_args[0]) for item in _require_type(value, list)
        )
    if container is Mapping:
        return {
            key: _convert_setting(item, type_args[1])
            for key, item in _require_type(value, dict).items()
        }
    if target_type is float and isinstance(value, int):
        return float(value)
    return _require_type(value, target_type)


def _require_type(value: Any, expected_type: type) -> Any:
    if not isinstance(value, expected_type):
        raise ValueError(f"expected {expected_type.__name__}, got {value!r}")
    return value
