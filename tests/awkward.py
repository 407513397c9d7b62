"""Generate a small laboratory dataset with a high rate of edge cases.

All data is synthetic, and much of it is deliberately malformed. Values are sampled from small sets,
so ties, duplicates, nulls and orphaned foreign keys are common. The data is also skewed: one order
accounts for a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.building import make_certificate_text, pdf

ORDER_IDS = [997, *range(1000, 1016), 12345, 9_999_999_999]
SERIALS = [
    "AB-1",
    " ab-1 ",
    "AB-1\t",
    "AB-2",
    "007",
    "7",
    "ÑX/9",
    "ñx/9",
    "S/N",
    "",
    " ",
    None,
]
READINGS = [18.0, 18.5, 21.5, 21.6, 26.0, 28.9, 29.0, 40.0, 56.0, 900.0, -6.7]
# Two of these timestamps are nonexistent or ambiguous in a time zone with daylight saving time.
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 23, 59, 59),
    datetime(2024, 3, 14),
    datetime(2024, 4, 2, 9),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 3, 5, 12),
]
LOADS = [
    datetime(2026, 3, 8, 2, 15),
    datetime(2026, 4, 1),
    datetime(2026, 4, 1, 23),
    datetime(2026, 5, 31, 0, 1),
]
NAMES = [
    *(f"cal_{number}.pdf" for number in range(90)),
    "CAL_1.pdf",
    "a b+c%20(1).PDF",
    "ñ😀.pdf",
    "ñ￮.pdf",
]
MALFORMED_REPLIES = [
    None,
    "",
    "nothing here",
    "{}",
    '} {"id": "1001/24"',
    '{"id": "1001/24",}',
    "{'id': '1001/24'}",
    '{"id": "1001/24", "id": "1002/24"}',
    '{"id": "1001/24", "x": {"y": 1}}',
    '{"id": "1001/24", "x": NaN}',
    '{"certificate_id": "", "id": "1001/24"}',
    '{"certificate_id": "1001/24\\n"}',
    '{"ID": "1001/24", "serial_number": [1, true]}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    choice = random.Random(seed).choice

    def random_order_id() -> int | None:
        return choice([1000, choice(ORDER_IDS), choice([*ORDER_IDS, 4242, None])])

    def random_timestamp() -> datetime | None:
        return choice([*TIMES, None])

    def make_snapshot_log(ids, make_values, load_times=LOADS) -> list[tuple]:
        rows = []
        for row_id in ids:
            initial = values = make_values()
            for loaded_at in load_times:
                updated = tuple(
                    choice([old, old, new]) for old, new in zip(values, make_values())
                )
                values = choice([values, values, updated, initial])
                rows += [(row_id, *values, loaded_at)] * choice([0, 1, 1, 1, 2])
        return rows

    def random_certificate_id() -> str:
        return f"{random_order_id() or 42:04d}/24"

    def random_date() -> str:
        return choice(
            [
                *(f"{ts.day}/{ts.month:02d}/{ts.year}" for ts in TIMES),
                "12/3/2024",
                "31/02/2024",
            ]
        )

    def random_reading(values) -> object:
        value = choice(values)
        return choice(
            [
                value,
                str(value),
                f" {value} ".replace(".", ","),
                str(value),
                choice([f"{value} C", "NaN", None]),
            ]
        )

    def random_reply() -> str | None:
        fields = {
            choice(
                ["certificate_id", "certificate_id", "certificate_nro", "id"]
            ): random_certificate_id(),
            "serial_number": choice([*SERIALS, 7]),
            "calibration_date": random_date(),
            "raw_temperature": random_reading(READINGS),
            "raw_temp_u": random_reading([0.1, 0.25, 0.3]),
            "raw_humidity": random_reading(READINGS),
            "raw_hum_u": random_reading([2.0, 3.0]),
        }
        full_json = json.dumps(fields)
        without_id = json.dumps(dict(list(fields.items())[1:]))
        return choice(
            [
                full_json,
                full_json,
                f"Sure:\n```json\n{full_json}\n``` {{}}",
                full_json,
                without_id,
                choice(MALFORMED_REPLIES),
            ]
        )

    def random_text() -> str:
        return make_certificate_text(
            random_certificate_id(), choice(SERIALS) or "", random_date()
        )

    def random_stored_text() -> str | None:
        return choice(
            [
                random_text(),
                random_text(),
                random_text(),
                random_text() + "😀x" * 5000,
                "x" * 9990 + "\n" + random_text(),
                "",
                None,
            ]
        )

    def make_file_row(path: str, content: bytes) -> tuple:
        return path, choice(TIMES), len(content), content

    shared_replies = [random_reply() for _ in range(4)]
    unchanged_text = random_text()
    return {
        "ordenes": make_snapshot_log(
            ORDER_IDS,
            lambda: (
                choice([1, 1, choice(range(1, 26)), choice(range(1, 26)), 99, None]),
                choice([5, None]),
                choice([6, None]),
                choice([1, 5, 8, None]),
                choice([0, 1, 2, None]),
                choice(["si", " SI ", "sí", "si\t", "NO", "", None]),
                *(random_timestamp() for _ in range(6)),
                choice([date(2024, 3, 10), date(2024, 4, 30), None]),
            ),
        ),
        "cambios_estados_ordenes": make_snapshot_log(
            [-65, -1, *range(1, 260), 2**62],
            lambda: (
                random_order_id(),
                choice([1, 2, 3, 3, 4, 5, 7, 8, 8, choice([6, 10, None])]),
                choice([9, 10, 11, None]),
                random_timestamp(),
                choice([None, "", "a\nb 😀"]),
                choice([0, 1, 2, None]),
                choice([0, 1]),
            ),
            [datetime(2026, 2, 1), *LOADS[1:], datetime(2026, 6, 1, 12)],
        ),
        "instrumentos_clientes": make_snapshot_log(
            range(1, 26),
            lambda: (
                choice([7, 7, 8, 9, 124, None]),
                choice([1, 2, 3, 4, 9, None]),
                choice(SERIALS),
                choice(SERIALS),
            ),
            [LOADS[1], datetime(2026, 4, 20), *LOADS[2:]],
        ),
        "modelos": make_snapshot_log(
            range(1, 5),
            lambda: (
                choice([1, 2, 9, None]),
                choice([1, 2, None]),
                choice(["M", "m", None]),
            ),
        ),
        "marcas": make_snapshot_log(
            [1, 2], lambda: (choice(["B", "B ", None]),), LOADS[:3]
        ),
        "certificate_files": [
            make_file_row("same.pdf", pdf(unchanged_text)),
            *(
                make_file_row(
                    path,
                    choice(
                        [
                            pdf(random_text()),
                            pdf(random_text(), "", "a\\b"),
                            pdf(random_text()),
                            pdf(""),
                            pdf(random_text())[:-3],
                            b"",
                        ]
                    ),
                )
                for path in [
                    *NAMES[60:],
                    "old/cal_1.pdf",
                    "cal_2.pdf.bak",
                    "_hidden.pdf",
                ]
            ),
        ],
        "certificate_texts": [
            ("same.pdf", TIMES[0], unchanged_text),
            *(
                (
                    choice([NAMES[70], choice(NAMES), choice(NAMES)]),
                    choice(TIMES),
                    random_stored_text(),
                )
                for _ in range(150)
            ),
        ],
        "extraction_ledger": [
            (
                filename,
                choice(TIMES) + timedelta(milliseconds=900),
                choice([False, False, False, False, None, True]),
                random_reply(),
                choice([*TIMES, *LOADS])
                + choice(
                    [
                        timedelta(0),
                        timedelta(hours=48),
                        timedelta(hours=48, microseconds=1),
                    ]
                ),
            )
            for filename in NAMES[:68]
        ],
        "trial_responses": [
            (
                filename,
                model,
                choice([False, False, None, True]),
                choice([shared_replies[i % 4]] * 2 + [random_reply()]),
            )
            for i, filename in enumerate(NAMES[:30])
            for model in ["a", "B", "ledger", "ñ"][: choice([1, 3, 4])]
        ],
        "golden_dataset": [
            (
                choice([NAMES[0], choice(NAMES[:30]), choice([*NAMES, None])]),
                random_order_id(),
                choice(SERIALS),
            )
            + (choice([*READINGS, None]), choice([*READINGS, None]))
            for _ in range(120)
        ]
        + [(None,) * 5, (NAMES[1], None, None, None, None)] * 2,
        "ambiental_limits": [
            (1, "temperature", 18.0, 26.0, "v00"),
            (1, "temperature", 18.5, None, "v00"),
            (2, "humidity", 21.5, 56.0, "v00"),
            (3, "Temperature", 0.0, 99.0, "v00"),
            (1, "temperature", 21.6, 40.0, "v01"),
            (4, "pressure", 900.0, 1100.0, "v02"),
            (None,) * 5,
        ],
        "ambiental_u": [
            (date(2020, 1, 1), date(2024, 3, 10), 0.25, 3.0),
            (date(2024, 3, 10), date(2024, 3, 14), 0.3, None),
            (date(2024, 3, 11), date(2024, 3, 12), 0.1, 2.0),
            *[(date(2025, 1, 1), date(2030, 12, 31), None, 2.5)] * 2,
            (None, date(2030, 1, 1), 9.0, 9.0),
            (date(2024, 12, 1), date(2024, 1, 1), 9.0, 9.0),
        ],
    }
