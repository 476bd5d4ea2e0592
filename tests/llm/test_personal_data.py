"""International account numbers of countries with few of them."""

from __future__ import annotations

import pytest

from halo.llm.personal_data import find_personal_data

# Example numbers of the kind that banks publish; none belongs to a person.
IBANS = """
BY13NBRB3600900000002Z00AB00 EG380019000500000000263180002 IQ98NBIQ850123456789012 LY83002048000020100120361
SV62CENR00000000000000700025 LC55HEMM000100010012001200023015 SC18SSCB11010000000000001497USD
ST23000100010051845310146 TL380080012345678910157 VA59001123000012345678 SD2129010501234001
BI4210000100010000332045181 DJ2100010000000154000100186 RU0304452522540817810538091310419
SO211000001001000100141 NI45BAPR00000013000003558124 MN121234123456789123 FK88SC123456789012
OM810180000001299123456 YE15CBYE0001018861234567891234 HN88CABF00000000000250005469
""".split()


@pytest.mark.parametrize("iban", IBANS)
def test_iban_is_found(iban):
    grouped = " ".join(iban[i:i + 4] for i in range(0, len(iban), 4))
    for written in (iban, grouped):
        spans = [s[1:3] for s in find_personal_data(f"Pay to {written}.") if s[0] == "iban"]
        assert spans == [(7, 7 + len(written))]
    wrong = iban[:-1] + ("1" if iban[-1] != "1" else "2")
    assert not [s for s in find_personal_data(f"Pay to {wrong}.") if s[0] == "iban"]
