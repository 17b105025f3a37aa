"""Text templates for licence detection: short licence statements and standard notices."""

from __future__ import annotations

UNKNOWN = "unknown"

# Common names and identifiers for the licences in each family.
_LICENCE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": ["Apache License, Version 2.0", "Apache License", "Apache-2.0"],
    "BSD": [
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-3-Clause",
    ],
    "CC-BY": [
        "Creative Commons Attribution 4.0 International License",
        "CC BY 3.0",
        "CC BY 4.0",
    ],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
    ],
    "CC-BY-ND": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ],
    "CC-BY-SA": [
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
    ],
    "GPL": [
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "MIT": ["MIT License", "MIT"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": [
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "Unlicense",
    ],
}
# Licences outside the supported families.
_OTHER_LICENCE_NAMES = [
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Common Development and Distribution License",
    "Eclipse Public License, version 2",
    "European Union Public Licence",
    "Open Government Licence, version 3",
    "SIL Open Font License",
]
_STATEMENT_TEMPLATES = [
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This software is distributed under the terms of the {}.",
    "Text is available under the {}.",
    "SPDX-License-Identifier: {}",
]

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation"
)
# The opening text of each licence's standard notice.
_NOTICES = {
    "AGPL": [_GNU_NOTICE.format("GNU Affero General Public License")],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "GPL": [_GNU_NOTICE.format("GNU General Public License")],
    "LGPL": [_GNU_NOTICE.format("GNU Lesser General Public License")],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}
# Synthetic sentences that use licence vocabulary but do not grant a licence.
_HARD_NEGATIVES = [
    "A driving license is required to use this vehicle on any public road.",
    "All seats are reserved, and members keep their voting rights.",
    "Copying a file to the source folder is free of charge.",
    "She studied software at MIT and works for a foundation.",
    "The Apache helicopter was released under heavy guard.",
    "The bar is licensed under the terms of a local law.",
    "The creative team met the Commons about international work.",
    "The general public may not use this door.",
    "Version 2.0 of the program is available for GNU, BSD and Mozilla users.",
]


def templates() -> list[tuple[str, str]]:
    """Return all (family, template text) pairs. ``UNKNOWN`` pairs are negative examples."""
    names_by_family = _LICENCE_NAMES | {UNKNOWN: _OTHER_LICENCE_NAMES}
    texts_by_family = _NOTICES | {UNKNOWN: _HARD_NEGATIVES}
    statements = [
        (family, template.format(name))
        for family, names in names_by_family.items()
        for name in names
        for template in _STATEMENT_TEMPLATES
    ]
    return statements + [
        (family, text) for family, texts in texts_by_family.items() for text in texts
    ]
