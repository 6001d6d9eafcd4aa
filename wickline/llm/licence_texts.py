"""Reference data for the licence scanner: each family's common names and passages from its published text."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceFamily:
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Templates for notices that apply the named licence to a work.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "Available under {}.",
    "Provided under the terms of {}.",
    "This work is licensed under {}.",
    "This project is licensed under the terms of {}.",
    "Text is available under {}; additional terms may apply.",
    "This software is made available under {}.",
    "The contents of this file are subject to {}.",
    "Use of this source code is governed by {}.",
    "You may copy and share this document under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Templates for negative examples that mention a licence without granting it.
MENTION_TEMPLATES = (
    "Many developers have heard of {}.",
    "The talk compared {} with its rivals.",
    "What does {} mean for a small company?",
    "Lawyers still argue about the wording of {}.",
    "A short history of {} appeared in the magazine.",
    "This article is about {}.",
    "Nobody on the team had read {}.",
    "Critics say that {} is too long.",
    "We asked the students to explain {} in their own words.",
    "{} came up twice in the interview.",
)

# Phrases that fit the licence name placeholder but belong to no supported family.
UNKNOWN_LICENCE_NAMES = (
    "the Example Corp Evaluation License",
    "a commercial license, version 2.0",
    "the terms agreed with the publisher",
    "the Artistic License 2.0",
    "the Sample License",
    "the Vendor Public License, version 3",
    "an End User License Agreement",
    "the Open Government Licence v3.0",
    "the Freedom of Information Act",
    "a pseudonym",
    "the supervision of the general public",
    "state law",
    "pressure from MIT",
)

# Hard negatives: ordinary prose that shares vocabulary with licence notices.
NON_LICENCE_PROSE = (
    "She renewed her driving license at the office in town.",
    "The restaurant is licensed to serve wine until midnight.",
    "All seats in the front row are reserved for the general public.",
    "Human rights are the subject of this work.",
    "He studied physics at MIT and was released from duty in the spring.",
    "The Apache web server, version 2.0, was released under a new logo.",
    "A gnu is a large antelope, and this program is about its life.",
    "Permission to park is granted to any person with a ticket, free of charge.",
    "The software is provided on a disk, and you may not use it without a password.",
    "Creative people met on the commons to share ideas and see the eclipse.",
    "You can download version 3 of the library or any later version from this page.",
    "The following conditions are met in most of the cases that we have seen.",
    "The domain of this function is the set of all public keys.",
    "If you have any questions, please write to us or visit our site.",
)


def _build_gnu_family(
    variant: str, acronym: str, versions: tuple[str, ...]
) -> LicenceFamily:
    name = " ".join(filter(None, ("GNU", variant, "General Public License")))
    names = [f"the {name}", f"the GNU {acronym}", f"the {acronym}"]
    for version in versions:
        short_version = version.removesuffix(".0")
        names += [
            f"the {name}, version {short_version}",
            f"the {name} v{version}",
            f"{acronym}v{short_version}",
            f"{acronym}-{version}",
        ]
    passages = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
        f"You should have received a copy of the {name} along with this program.",
    )
    return LicenceFamily(tuple(names), passages)


def _build_creative_commons_family(code: str, terms: str) -> LicenceFamily:
    names = [f"CC {code}", f"the Creative Commons {terms} License"]
    for version, scope in (("3.0", "Unported"), ("4.0", "International")):
        names += [
            f"CC {code} {version}",
            f"a Creative Commons {terms} {version} {scope} License",
        ]
    return LicenceFamily(tuple(names))


FAMILIES = {
    "MIT": LicenceFamily(
        (
            "the MIT License",
            "the MIT Licence",
            "the Expat License",
            "an MIT-style license",
            "MIT",
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "Apache": LicenceFamily(
        (
            "the Apache License, Version 2.0",
            "the Apache License 2.0",
            "the Apache 2.0 license",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        ),
    ),
    "BSD": LicenceFamily(
        (
            "the BSD License",
            "the 3-Clause BSD License",
            "a BSD-style license",
            "BSD-2-Clause",
            "BSD-3-Clause",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "ISC": LicenceFamily(
        ("the ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ),
    ),
    "MPL": LicenceFamily(
        (
            "the Mozilla Public License",
            "the Mozilla Public License, version 2.0",
            "MPL-2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
            "was not distributed with this file, You can obtain one at",
        ),
    ),
    "EPL": LicenceFamily(
        (
            "the Eclipse Public License",
            "the Eclipse Public License 2.0",
            "EPL-1.0",
            "EPL-2.0",
        ),
        (
            "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License 2.0 which is available at",
        ),
    ),
    "GPL": _build_gnu_family("", "GPL", ("2.0", "3.0")),
    "LGPL": _build_gnu_family("Lesser", "LGPL", ("2.1", "3.0")),
    "AGPL": _build_gnu_family("Affero", "AGPL", ("3.0",)),
    "CC-BY": _build_creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _build_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _build_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _build_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenceFamily(
        (
            "CC0",
            "CC0 1.0 Universal",
            "the Creative Commons CC0 Public Domain Dedication",
            "the Unlicense",
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work.",
        ),
    ),
    "all-rights-reserved": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "Copyright (c) the authors. All rights reserved.",
            "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
            "without the prior written permission of the publisher.",
        ),
    ),
}
