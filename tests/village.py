"""A transit network dataset small enough to verify by hand. All personal data is fictional."""

from datetime import date, datetime

TODAY = date(2024, 3, 1)


def parse_timestamp(text):
    return datetime.fromisoformat(f"2024-{text}")


def make_traveler(traveler_id, firstname, lastname, email, town, login=None):
    return (
        traveler_id,
        firstname,
        lastname,
        email,
        "0100000000",
        "1 High Street",
        town,
        "75001",
        login,
    )


def backlog(kind, arg_names, *calls, first_seq=1):
    """Build one `kind` request per call, mapping the space-separated `arg_names` to its values."""
    return [
        {
            "seq": seq,
            "received_at": parse_timestamp("02-01"),
            "kind": kind,
            **dict(zip(arg_names.split(), call)),
        }
        for seq, call in enumerate(calls, start=first_seq)
    ]


BASE_EXPORTS = {
    "transport_types": [
        ("M", "Metro", 300, 2),
        ("B", "Bus", 50, 5),
        ("T", "Train", 301, 4),
    ],
    "fare_zones": [
        (1, "Centre", 1.5),
        (2, "Ring", 2.25),
        (3, "Outer", 3.0),
        (5, "Far", 4.0),
    ],
    "stations": [
        (1, "Alma", "Paris", 1, "M"),
        (2, "arago", "Villejuif", 2, "M"),
        (3, "Cité", "VILLEJUIF", 3, "M"),
        (4, "Alma", "Paris", 1, "B"),
        (5, "Étang", "Melun", 5, "B"),
    ],
    "line_stops": [
        ("M1", "M", 1, 1),
        ("M1", "M", 2, 2),
        ("M1", "M", 3, 7),
        ("B1", "B", 4, 1),
        ("B2", "B", None, None),
    ],
    "travelers": [
        make_traveler(1, "Anne", "Martinez", "a@x", "Villejuif", "Martin_A"),
        make_traveler(2, "Alex", "Martineau", "b@x", "Paris"),
        make_traveler(3, "zoé", "Roy", "c@x", "paris", "Roy_z"),
        make_traveler(4, "zack", "Roy", "d@x", "Melun"),
    ],
    "services": [(1, "Ops", 50), (2, "Board", 100), (3, "Idle", 0)],
    "staff_contracts": [
        (1, 1, "Ops", date(2023, 1, 1), date(2024, 1, 1)),
        (2, 3, "Board", date(2023, 6, 1), None),
    ],
    "offers": [
        ("MON", "Monthly", 10.05, 1, 1, 2),
        ("YR", "Yearly", 30.0, 12, 1, 3),
        ("NEW", "Unused", 5.0, 1, 1, 1),
    ],
    "subscriptions": [
        (1, 1, "MON", date(2023, 1, 31), "Registered"),
        (2, 2, "YR", date(2024, 6, 1), "Registered"),
        (3, 4, "MON", date(2023, 3, 1), "Pending"),
    ],
    "journeys": [
        (1, 1, parse_timestamp("01-05 08:00"), parse_timestamp("01-05 08:30"), 1, 2),
        (2, 1, parse_timestamp("01-31 23:50"), parse_timestamp("02-01 00:20"), 3, 2),
        (3, 2, parse_timestamp("01-05 09:00"), parse_timestamp("01-05 09:20"), 1, 2),
        (4, 2, parse_timestamp("01-06 09:00"), parse_timestamp("01-06 09:20"), 1, 2),
        (5, 3, parse_timestamp("01-06 10:00"), parse_timestamp("01-06 10:30"), 1, 2),
        (5, 3, parse_timestamp("01-06 10:00"), parse_timestamp("01-06 10:30"), 1, 2),
    ],
}
