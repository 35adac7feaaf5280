"""Reference SQL that states what several queries return.

Each ``<query>.sql`` file is plain SQL over the trade tables registered as
views under their own names. The tests run it in an embedded SQL engine and
compare the bag of rows with the Spark query.

Two placeholders are filled in when a file is loaded, so that no digit table
is written out by hand: ``{{unicode_digits}}`` becomes every non-ASCII
decimal digit and ``{{ascii_digits}}`` their ASCII values, in the same order.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the reference SQL for query ``name``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    if "{{" in text:
        from ledgerline.functions.numbers import unicode_digits

        src, dst = unicode_digits()
        text = text.replace("{{unicode_digits}}", src).replace("{{ascii_digits}}", dst)
    return text


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
