"""Registry of the batch and streaming jobs available to the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from almoner.models import contact_type, donor_history, gift_account, payer_match
from almoner.plans import (
    audits,
    banking,
    contact_table,
    contacts,
    crm,
    duplicates,
    estimates,
    giving,
    imports,
    intake,
    ledger,
    mandates,
    notes,
)
from almoner.streaming import (
    banking as bank_streams,
    changes as change_streams,
    ledger as ledger_streams,
    notes as note_streams,
)


def _discover_jobs(
    modules: list[ModuleType], signature_prefixes: list[tuple[str, str]]
) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and tuple(inspect.signature(function).parameters)[:2] in signature_prefixes
    }


BATCH_JOBS = _discover_jobs(
    [
        *(
            intake,
            audits,
            contacts,
            contact_table,
            crm,
            notes,
            imports,
            mandates,
            ledger,
        ),
        *(banking, duplicates, giving, estimates),
        *(contact_type, donor_history, gift_account, payer_match),
    ],
    [("spark", "data_dir"), ("spark", "folder")],
)

STREAM_JOBS = _discover_jobs(
    [ledger_streams, bank_streams, change_streams, note_streams], [("spark", "inbox")]
)


def get_job_summary(job: Callable) -> str:
    """Return the first line of the job's docstring, without inline code markup."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
