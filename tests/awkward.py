"""Small input tables sampled from a few edge-case values, so ties and nulls often coincide.

All users, logins and amounts, and the deliberately malformed ids, are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from uuid import UUID

_TIMESTAMPS = [
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 3, 8, 2, 30),  # Nonexistent in New York (DST gap).
    datetime(2020, 11, 1, 1, 30),  # Ambiguous in New York (DST overlap).
    datetime(2020, 11, 9),
    datetime(2020, 12, 4),
    datetime(2020, 12, 10),
    datetime(2021, 1, 1),
    datetime(2021, 1, 4),
    datetime(2021, 1, 23, 20),
    datetime(2021, 2, 4),
    datetime(2021, 2, 6, 20),
    datetime(2021, 2, 6, 21),
    datetime(2021, 2, 6, 22),
    datetime(2021, 2, 6, 23),
    datetime(2021, 2, 7),
    datetime(2021, 2, 9, 12),
]
_AMOUNTS = (
    "0 0.000001 -5 -10 499.999999 500 996 996.0004 996.0006 1000 1000 1500 3000".split()
)
_EXTREME_AMOUNTS = ["999999999999.999999", "-999999999999.999999"]
_TYPES = (
    ["deposit"] * 6
    + ["withdrawal"] * 4
    + ["Deposit", "deposit ", "", 'a"\\\tb\n', "t" * 37]
)
_COUNTRIES = ["Avalon", "Avalon", "avalon", "", "Île", "Île", "￮", "😀", "c" * 129]
_ACCOUNT_TYPES = ["real"] * 6 + ["demo", "demo", "Real", "", "real-professional"]


def tables(seed):
    """Generate all input tables, satisfying only the enforced keys. Orders include duplicates."""
    rng = random.Random(seed)

    def random_uuid():
        return str(UUID(int=rng.getrandbits(128)))

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def skewed_choice(values):
        return values[0] if rng.random() < 0.33 else rng.choice(values)

    def random_time():
        return rng.choice(_TIMESTAMPS) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1, -1])
        )

    def random_amount():
        return maybe_null(
            Decimal(rng.choice(_EXTREME_AMOUNTS if rng.random() < 0.02 else _AMOUNTS))
        )

    def deduplicate(rows, num_key_columns):
        return list({row[:num_key_columns]: row for row in rows}.values())

    def add_duplicates(rows):
        return rows + [skewed_choice(rows) for _ in range(len(rows) // 3)]

    user_ids = [random_uuid() for _ in range(30)] + [
        "",
        "stranger",
        random_uuid(),
        random_uuid(),
    ]
    logins = [f"login{n}" for n in range(50)] + [
        "",
        "Login1",
        "login1 ",
        "😀" * 36,
        "x" * 37,
    ]
    logins += ["y" * 65, "unlisted", "also unlisted"]
    row_ids = [random_uuid() for _ in range(400)] + ["", "a", "ab", "A"]

    def random_user():
        registered_at = rng.choice(_TIMESTAMPS[:9]) + timedelta(
            microseconds=rng.choice([0, 0, 1, -1])
        )
        return maybe_null(registered_at), maybe_null(rng.choice(_COUNTRIES))

    def random_account():
        return maybe_null(skewed_choice(user_ids)), maybe_null(
            rng.choice(_ACCOUNT_TYPES)
        )

    def random_operation_key():
        return skewed_choice(logins), rng.choice(_TYPES), random_time()

    def random_ledger_row(row_id):
        operation_type = maybe_null(rng.choice(_TYPES))
        user_id = maybe_null(skewed_choice(user_ids))
        return (
            row_id,
            operation_type,
            maybe_null(random_time()),
            user_id,
            random_amount(),
            maybe_null(random_time()),
        )

    def perturb_row(row):
        return tuple(
            new if rng.random() < 0.15 else old
            for old, new in zip(row, random_ledger_row(row[0]))
        )

    def maybe_corrupt_id(text):
        variants = [
            text.upper(),
            text.replace("-", ""),
            text + "\n",
            " " + text,
            text[:-1] + "g",
        ]
        return rng.choice(variants) if rng.random() < 0.25 else text

    source = [random_ledger_row(row_id) for row_id in row_ids[100:]]
    target = [perturb_row(row) for row in source if rng.random() < 0.9]
    # Add groups of matching operations with distinct ids, and operations split into two rows.
    for ledger in (source, target):
        for _ in range(40):
            operation_time = _TIMESTAMPS[6] + timedelta(seconds=150 * rng.randrange(40))
            ledger.append(
                (
                    random_uuid(),
                    "deposit",
                    operation_time,
                    rng.choice(user_ids[:2]),
                    Decimal(7),
                    random_time(),
                )
            )
    for minute in range(12):
        unsplit_ledger, split_ledger = rng.sample([source, target], 2)
        shared_fields = (
            "withdrawal",
            _TIMESTAMPS[7] + timedelta(minutes=minute),
            user_ids[minute % 3],
        )
        unsplit_ledger.append(
            (random_uuid(), *shared_fields, Decimal(10), random_time())
        )
        split_ledger += [
            (random_uuid(), *shared_fields, Decimal(n), random_time())
            for n in (4, rng.choice([6, 6, 5]))
        ]

    landing_rows = [
        random_ledger_row(maybe_null(maybe_corrupt_id(rng.choice(row_ids[130:280]))))
        for _ in range(200)
    ]
    landing_rows = [
        (*row[:3], row[3] and maybe_corrupt_id(row[3]), *row[4:])
        for row in landing_rows
    ]
    return {
        "tb_users": [(user_id, *random_user()) for user_id in user_ids[:-3]],
        "tb_logins": [(login, *random_account()) for login in logins[:-2]],
        "tb_operations": deduplicate(
            [(*random_operation_key(), random_amount()) for _ in range(400)], 3
        ),
        "tb_orders": [(skewed_choice(logins), random_time()) for _ in range(150)],
        "tb_operations_source": source,
        "tb_operations_target": target,
        "ods_operations": [random_ledger_row(row_id) for row_id in row_ids[:100]]
        + [*map(perturb_row, source[:100])],
        "landing_users": add_duplicates(
            [
                (
                    maybe_null(skewed_choice(user_ids)),
                    *random_user(),
                    maybe_null(random_time()),
                )
                for _ in range(120)
            ]
        ),
        "landing_logins": add_duplicates(
            [
                (
                    maybe_null(rng.choice(logins)),
                    *random_account(),
                    maybe_null(random_time()),
                )
                for _ in range(60)
            ]
        ),
        "landing_operations": add_duplicates(
            [
                (
                    *map(maybe_null, random_operation_key()),
                    random_amount(),
                    maybe_null(random_time()),
                )
                for _ in range(500)
            ]
        ),
        "landing_orders": add_duplicates(
            [
                (
                    maybe_null(skewed_choice(logins)),
                    maybe_null(random_time()),
                    maybe_null(random_time()),
                )
                for _ in range(150)
            ]
        ),
        "landing_ledger": add_duplicates(landing_rows),
    }
