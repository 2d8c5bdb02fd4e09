"""Licence notice templates used to train the licence classifier and confirm its predictions."""

from __future__ import annotations

# Common phrasings of a licence notice, with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The text is available under {}.",
    "Use of this source code is governed by {}.",
)

# Licence names as they appear in prose, by family.
LICENCE_NAMES = {
    "MIT": (
        "the MIT License",
        "the MIT licence",
        "the Expat License",
        "an MIT-style license",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache Software License",
    ),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the 2-clause BSD license",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License", "the ISC licence"),
    "MPL": ("the Mozilla Public License, v. 2.0", "the MPL 2.0"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License v2",
        "the GNU GPL",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 3",
        "the GNU Library General Public License",
        "the LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPLv3",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "the Unlicense",
        "the Creative Commons Zero Public Domain Dedication",
    ),
}

# SPDX identifiers by family.
SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Short names used in metadata fields such as "License:", by family.
SHORT_NAMES = {
    "MIT": ("MIT",),
    "Apache": ("Apache",),
    "BSD": ("BSD",),
    "ISC": ("ISC",),
    "MPL": ("MPL",),
    "GPL": ("GPL", "GPLv2", "GPLv3"),
    "LGPL": ("LGPL", "LGPLv2", "LGPLv3"),
    "AGPL": ("AGPL", "AGPLv3"),
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
    any later version."""

# Sentences from licence texts or their standard headers that grant or reserve rights.
GRANT_TEXTS = {
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    "Apache": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
    ),
    "BSD": (
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": (_GNU_NOTICE.format("General"),),
    "LGPL": (_GNU_NOTICE.format("Lesser General"),),
    "AGPL": (_GNU_NOTICE.format("Affero General"),),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Body clauses of the long licences, included so that a full licence text outranks the other licences it mentions.
CLAUSES = {
    "Apache": (
        """"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections
        1 through 9 of this document.""",
        """"Licensor" shall mean the copyright owner or entity authorized by the copyright owner that is granting the
        License.""",
    ),
    "MPL": (
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not
        use this file except in compliance with the License.""",
        """This Source Code Form is "Incompatible With Secondary Licenses", as defined by the Mozilla Public License,
        v. 2.0.""",
    ),
    "GPL": (
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
        "This General Public License does not permit incorporating your program into proprietary programs.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "LGPL": (
        """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of
        the GNU General Public License, supplemented by the additional permissions listed below.""",
        """A "library" means a collection of software functions and/or data prepared so as to be conveniently linked
        with application programs (which use some of those functions and data) to form executables.""",
        """A program that contains no derivative of any portion of the Library, but is designed to work with the Library
        by being compiled or linked with it, is called a "work that uses the Library".""",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "AGPL": (
        """The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
        specifically designed to ensure cooperation with the community in the case of network server software.""",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "public-domain": (
        """Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing to a
        commons of creative, cultural and scientific works""",
    ),
}

# Bigrams indicating that a paragraph applies a licence rather than just mentioning it.
GRANT_PHRASES = (
    "available under",
    "distributed under",
    "governed by",
    "license identifier",
    "licensed under",
    "licenced under",
    "provided under",
    "published under",
    "released under",
    "subject to",
    "terms of",
)
# Regex for negation and comparison cues. A licence named in the rest of the clause does not apply.
NEGATION_PATTERN = (
    r"(?:not|never|no longer|isn['’]t)\s+(?:licen[sc]ed|released|available|covered|governed|under|in the public)"
    r"|not distributed under|such as the|unlike the|instead of the|(?:in)?compatible with the|similar to the"
)

# Mostly fictional licences outside every family. They teach the classifier that phrasing alone implies no family.
OTHER_LICENCE_NAMES = (
    "the Harbour Community License",
    "the Orchard Public License, version 3",
    "the Lantern Source License, Version 2.0",
    "the Meadow Research License 4.0",
    "the General Terms of the Guild",
    "the Artistic License 2.0",
    "a separate commercial license",
    "the same license as the project",
    "the terms in the LICENSE file",
)

# Synthetic sentences that share vocabulary with the licence families but apply none of them.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car.",
    "The restaurant is licensed to sell wine to the general public.",
    "The prisoner was released under supervision.",
    "They studied at MIT and now work on free software.",
    "The Apache web server is available in version 2.0.",
    "A gnu is a large antelope, and the lesser kudu a small one.",
    "All seats are reserved, and human rights are on the agenda.",
    "The creative team met in the commons to discuss attribution.",
    "Please send a copy of this file, and cc the international office by 4.",
    "The source of the river lies in a public park beyond the domain of the duke.",
    "Permission was granted, free of charge, to use the hall for any purpose.",
    "Der Zug kommt mit Verspätung.",
    "Copy this document under the terms of the GNU Free Documentation License of the Free Software Foundation.",
    "Released under the GNU Free Documentation License, Version 1.3 or any later version.",
)


def licence_templates() -> dict[str, list[str]]:
    """Return all template texts, keyed by licence family."""
    return {
        family: [
            *_render_notices(LICENCE_NAMES.get(family, ())),
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in SPDX_IDENTIFIERS.get(family, ())
            ),
            *(f"License: {name}" for name in SHORT_NAMES.get(family, ())),
            *GRANT_TEXTS.get(family, ()),
            *CLAUSES.get(family, ()),
        ]
        for family in LICENCE_NAMES | GRANT_TEXTS
    }


def other_licence_notices() -> list[str]:
    """Return notices for licences that belong to no family."""
    return [
        *_render_notices(OTHER_LICENCE_NAMES),
        "SPDX-License-Identifier: LicenseRef-Harbour-1.0",
    ]


def held_out_templates() -> list[str]:
    """Return one notice per licence name, held out from training and used for calibration."""
    names = [
        *OTHER_LICENCE_NAMES,
        *(name for names in LICENCE_NAMES.values() for name in names),
    ]
    return [
        NOTICE_TEMPLATES[i % len(NOTICE_TEMPLATES)].format(name)
        for i, name in enumerate(names)
    ]


def _render_notices(names: tuple[str, ...]) -> list[str]:
    return [template.format(name) for name in names for template in NOTICE_TEMPLATES]
