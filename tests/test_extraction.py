"""Tests for PDF decoding, prompting and inference. LLM responses, keys and corrupt files are synthetic."""

import io
import json
import sys
import urllib.error
from types import SimpleNamespace

import pytest
from calibrant.adapters.decoders import decode_plain_pdf, pypdf_decoder
from calibrant.operators.decoding import extract_text
from calibrant.sources.schemas import LEDGER, TEXTS
from calibrant.statements import statement
from tests.building import make_df, pdf, settings
from tests.comparing import assert_same_rows


def test_extract_text_concatenates_pages_and_flags_failures():
    cases = {
        "pages": (pdf("a (ñ)\nb\\", "", "c"), 3, "a (ñ)\nb\\\nc\n"),
        "scan": (pdf(""), 1, ""),
        "text before any page": (b"%PDF-\n(lost) Tj\n%%EOF", 0, ""),
        "cut short": (pdf("a")[:-2], None, "ERROR_PDF: unreadable"),
        "empty": (b"", None, "ERROR_PDF: unreadable"),
    }
    files_df = make_df(
        "name string, file_bytes binary",
        [(name, case[0]) for name, case in cases.items()],
    )
    expected = [(name, *case[1:]) for name, case in cases.items()]
    assert_same_rows(extract_text(files_df, decode_plain_pdf).collect(), expected)


def test_extract_text_tolerates_mid_file_errors_and_invalid_text():
    def faulty_decoder(content: bytes):
        yield from ["first \ud800", None]
        if content:
            raise KeyError(7)

    decoded_df = extract_text(
        make_df("file_bytes binary", [(b"x",), (b"",)]), faulty_decoder
    )
    assert decoded_df.collect() == [(None, "ERROR_PDF: 7"), (2, "first ?\n")]


def test_pypdf_decoder_fails_fast_without_pypdf(monkeypatch):
    monkeypatch.setitem(sys.modules, "pypdf", None)
    with pytest.raises(ImportError):
        pypdf_decoder()

    def fake_reader(stream):
        return SimpleNamespace(
            pages=[SimpleNamespace(extract_text=stream.read().decode)]
        )

    monkeypatch.setitem(sys.modules, "pypdf", SimpleNamespace(PdfReader=fake_reader))
    assert pypdf_decoder()(b"page") == ["page"]


@pytest.fixture
def endpoint(monkeypatch):
    """Mock the LLM endpoint, raising an HTTP error for each status in ``failures`` before succeeding."""
    state = SimpleNamespace(requests=[], failures=[])

    def fake_urlopen(request, timeout):
        state.requests.append(request)
        if state.failures:
            raise urllib.error.HTTPError(
                request.full_url, state.failures.pop(0), "refused", {}, None
            )
        payload = json.loads(request.data)
        content = f"{payload['model']}:{payload['messages'][0]['content']}"
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": content}}]}).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    return state
