"""Licence names and notice templates, used to train the licence classifier and to validate
its predictions."""

from __future__ import annotations

import re

# Common names and SPDX identifiers of each family.
NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 license",
        "the Apache Software License",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD License",
        "a BSD-style license",
        "the 3-clause BSD license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "the Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "the Expat License", "MIT"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "proprietary": ("a proprietary license", "a commercial license"),
    "public-domain": ("CC0 1.0", "the Creative Commons Zero waiver", "the Unlicense"),
}

# Licence declaration templates, with a placeholder for the licence name.
PHRASE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Published under {}.",
    "This work is licensed under {}.",
    "This project is made available under {}.",
    "Distributed under the terms of {}.",
    "This file is subject to the terms of {}.",
    "Use of this source code is governed by {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
    "Text is available under {}; additional terms may apply.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Standard endings of a copyright line. Treated as proprietary unless an open licence follows.
RIGHTS_RESERVED_NOTICES = (
    "All rights reserved.",
    "Alle Rechte vorbehalten.",
    "Todos los derechos reservados.",
    "Tous droits réservés.",
)

# Standard wording that identifies a family without naming it.
NOTICES = {
    "Apache": (
        "You may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "This permission notice shall be included in all copies or substantial portions of the"
        " Software.",
    ),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "proprietary": (
        *RIGHTS_RESERVED_NOTICES,
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying or distribution is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
}

# Name patterns for licences outside the known families. The filler token "zzz" represents any
# out-of-vocabulary word.
UNKNOWN_LICENSE_NAMES = (
    "the zzz License",
    "the zzz Public License",
    "the zzz License, Version 2.0",
    "the zzz zzz Software License",
    "the zzz Public License, version 3",
    "the GNU zzz zzz License",
    "a zzz-style license",
    "the zzz zzz License 1.0",
)

# Synthetic negative training examples: ordinary sentences that use licence vocabulary.
HARD_NEGATIVES = (
    "She studied at MIT and later moved away.",
    "The Apache server is available under a new address.",
    "His driving license was suspended.",
    "The prisoner was released under the new law.",
    "The album was published under another name.",
    "The club is licensed to sell drinks.",
    "All seats are reserved, and human rights apply to all.",
    "The general public may obtain a copy free of charge.",
    "The House of Commons is governed by a creative speaker.",
    "Version 2.0 of the GNU software runs on BSD.",
    "Food was distributed under the terms of the truce.",
)


def templates_by_family() -> dict[str, list[str]]:
    """Return all expanded phrases and standard notices for each family."""
    return {
        family: [*expand_phrases(names), *NOTICES.get(family, ())]
        for family, names in NAMES.items()
    }


def markers_by_family() -> dict[str, list[str]]:
    """Return each family's markers: its names without the leading article, and its notices."""
    return {
        family: [
            *(re.sub("^(the|an?) ", "", name) for name in names),
            *NOTICES.get(family, ()),
        ]
        for family, names in NAMES.items()
    }


def expand_phrases(names: tuple[str, ...]) -> list[str]:
    """Format every phrase template with each of the given licence names."""
    return [template.format(name) for name in names for template in PHRASE_TEMPLATES]
