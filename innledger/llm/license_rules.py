"""Signatures of software and content licenses, as regular expressions over normalised words.

Texts are matched in lower case with one space between words and all
punctuation gone, so "GPL-3.0+" reads ``gpl 3 0``.  Each line gives a label, a
keyword that every match contains, and the expression.  The four groups are
ordered: a notice or identifier says more than a license's full name, that more
than its short name, and that more than a vague hint.  Within a group, earlier
lines go first.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    strength: int  # 1 (a notice or identifier) to 4 (a hint)
    keyword: str
    pattern: str


#: How sure a detection of each strength makes us.
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.7, 4: 0.3}

UNDER = r"(?:licensed|released|available|distributed|published|provided|made available) under (?:the )?(?:terms of )?(?:the )?"

NOTICES = r"""
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy
mit-0 | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
isc | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
hpnd | permission to use | permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted
ntp | permission to use | permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse or promote | neither the names? of .{1,120} may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
apache-2 | apache license | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
gpl-2-or-later | general public license | under the terms of the gnu general public license as published by the free software foundation either version 2 (?:of the license )?or at your option any later version
gpl-3-or-later | general public license | under the terms of the gnu general public license as published by the free software foundation either version 3 (?:of the license )?or at your option any later version
gpl-2 | general public license | under the terms of the gnu general public license (?:version 2 )?as published by the free software foundation version 2
lgpl-2.1-or-later | lesser general public | under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 (?:of the license )?or at your option any later version
lgpl-3-or-later | lesser general public | under the terms of the gnu lesser general public license as published by the free software foundation either version 3 (?:of the license )?or at your option any later version
agpl-3-or-later | affero general public | under the terms of the gnu affero general public license as published by the free software foundation either version 3 (?:of the license )?or at your option any later version
gfdl | free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2 | mozilla public | subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla public | the contents of this file are subject to the mozilla public license version 1 1
epl-1 | eclipse public | made available under the terms of the eclipse public license v1 0
epl-2 | eclipse public | made available under the terms of the eclipse public license v?(?:ersion )?2 0
cddl-1 | common development | subject to the terms of the common development and distribution license
unlicense | public domain | this is free and unencumbered software released into the public domain
wtfpl | do what the | do what the fuck you want to public license
zlib | warranty | this software is provided as is without any express or implied warranty in no event will the authors be held liable
boost-1 | boost software | distributed under the boost software license version 1 0
boost-1 | permission is hereby | permission is hereby granted free of charge to any person or organization obtaining a copy
artistic-2 | artistic license | under the terms of the artistic license (?:version )?2 0
perl | perl itself | redistribute it and or modify it under the same terms as perl itself
ofl-1.1 | open font | licensed under the sil open font license version 1 1
php-3 | php license | subject to version 3 0?1? ?of the php license
postgresql | permission to use | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
x11 | x consortium | except as contained in this notice the name of the x consortium shall not be used
ncsa | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy .{1,400} neither the names of
ms-pl | microsoft public | licensed under the microsoft public license
cecill-2 | cecill | governed by the cecill license under french law
eupl-1.2 | eupl | licensed under the eupl version 1 2
sspl-1 | server side public | under the terms of the server side public license version 1
busl-1.1 | business source | licensed under the business source license (?:version )?1 1
elastic-2 | elastic license | licensed under the elastic license 2 0
commons-clause | commons clause | subject to the commons clause license condition
odbl-1 | open database | made available under the open database license
cc0 | possible under law | to the extent possible under law .{1,200} has waived all copyright
cc0 | creative commons zero | licensed under (?:the )?creative commons zero
public-domain | public domain | (?:dedicated|released) to the public domain
ogl-3 | open government | licensed under the open government licence v3 0
proprietary | proprietary | (?:confidential and proprietary|proprietary and confidential) .{0,80}(?:license|copyright)
no-redistribution | prior written | may not be (?:reproduced|copied|redistributed) .{0,120}without (?:the )?(?:express )?prior written (?:permission|consent) of the copyright
"""

NAMES = r"""
mit | mit license | (?:under )?the mit license
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) license
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd) license
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd) license
apache-1 | apache | apache (?:software )?license version 1 0
apache-1.1 | apache | apache (?:software )?license version 1 1
apache-2 | apache | apache (?:software )?license (?:v|version )?2(?: 0)?
isc | isc license | the isc license
zlib | zlib | zlib (?:libpng )?license
mpl-1 | mozilla | mozilla public license (?:v |version )?1 0
mpl-1.1 | mozilla | mozilla public license (?:v |version )?1 1
mpl-2 | mozilla | mozilla public license (?:v |version )?2 0
epl-1 | eclipse | eclipse public license (?:v |version )?1 0
epl-2 | eclipse | eclipse public license (?:v |version )?2 0
edl-1 | eclipse | eclipse distribution license (?:v |version )?1 0
cddl-1 | common development | common development and distribution license (?:v |version )?1 0
cddl-1.1 | common development | common development and distribution license (?:v |version )?1 1
cpl-1 | common public | common public license (?:v |version )?1 0
ipl-1 | ibm public | ibm public license (?:v |version )?1 0
artistic-1 | artistic | artistic license (?:v |version )?1 0
artistic-2 | artistic | artistic license (?:v |version )?2 0
boost-1 | boost | boost software license (?:v |version )?1 0
ofl-1.1 | open font | sil open font license (?:v |version )?1 1
python-2 | python | python software foundation license (?:v |version )?2
ruby | ruby license | the ruby license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
osl-3 | open software | open software license (?:v |version )?3 0
afl-3 | academic free | academic free license (?:v |version )?3 0
eupl-1.1 | european union | european union public licence (?:v |version )?1 1
eupl-1.2 | european union | european union public licence (?:v |version )?1 2
cecill-b | cecill | cecill b (?:free software )?license
cecill-c | cecill | cecill c (?:free software )?license
ncsa | ncsa | (?:university of illinois )?ncsa open source license
upl-1 | universal permissive | universal permissive license (?:v |version )?1 0
qpl-1 | q public | q public license (?:v |version )?1 0
lppl-1.3 | latex project | latex project public license (?:v |version )?1 3c?
odbl-1 | open database | open database license
odc-by-1 | open data commons | open data commons attribution license
pddl-1 | public domain dedication | public domain dedication and licen[cs]e
openrail | responsible | responsible ai licen[cs]es?
llama-community | llama | llama (?:2 |3 |3 1 )?community license
free-art | free art | free art license
sspl-1 | server side | server side public license
busl-1.1 | business source | business source license
mulan-2 | mulan | mulan permissive software license (?:v |version )?2
json | good not evil | the software shall be used for good not evil
beerware | beer ware | the beer ware license
vim | vim license | the vim license
openssl | openssl license | the openssl license
"""

SHORT_NAMES = r"""
mit | mit license | mit license
mit | expat license | expat license
bsd | bsd license | bsd (?:style )?license
apache | apache license | apache (?:software )?license
isc | isc license | isc license
mpl | mozilla public | mozilla public license
epl | eclipse public | eclipse public license
cddl | cddl | cddl license
artistic | artistic license | artistic license
boost | boost software | boost software license
ofl | open font license | open font license
python | python license | python (?:software foundation )?license
gpl | general public license | (?:gnu )?general public license
lgpl | lesser general public | (?:gnu )?lesser general public license
lgpl | library general public | (?:gnu )?library general public license
agpl | affero general public | (?:gnu )?affero general public license
gfdl | free documentation | (?:gnu )?free documentation license
gpl | gpl | (?:gnu )?gpl
lgpl | lgpl | (?:gnu )?lgpl
agpl | agpl | (?:gnu )?agpl
cc | creative commons | creative commons licen[cs]e
cc0 | cc0 | cc0
unlicense | the unlicense | the unlicense
wtfpl | wtfpl | wtfpl
public-domain | public domain | in the public domain
commercial | commercial license | commercial license
royalty-free | royalty free | royalty free license
"""

HINTS = r"""
all-rights-reserved | all rights reserved | (?:copyright .{0,80})?all rights reserved
copyleft | copyleft | copyleft
open-source | open source licen | open source licen[cs]e
free-software | free software licen | free software licen[cs]e
see-license | license file | (?:see|read) the license file
see-license | license txt | license txt
custom | license agreement | (?:end user )?license agreement
custom | subject to licen | subject to licen[cs]e
"""

#: SPDX short identifiers after "SPDX-License-Identifier:"; dots and dashes separate words.
SPDX = """MIT MIT-0 ISC 0BSD BSD-2-Clause BSD-3-Clause BSD-4-Clause Apache-1.0 Apache-1.1 Apache-2.0 MPL-1.0 MPL-1.1 MPL-2.0
EPL-1.0 EPL-2.0 CDDL-1.0 CDDL-1.1 Artistic-1.0 Artistic-2.0 BSL-1.0 OFL-1.1 Zlib Unlicense WTFPL PostgreSQL Python-2.0 PSF-2.0 Ruby
NCSA MS-PL MS-RL OSL-3.0 AFL-3.0 EUPL-1.1 EUPL-1.2 CECILL-2.1 UPL-1.0 X11 HPND NTP PHP-3.01 SSPL-1.0 BUSL-1.1 ODbL-1.0 PDDL-1.0 CC0-1.0""".split()

#: GNU licenses: label, name, versions.
GNU = (("gpl", "general public license", ("1", "2", "3")), ("lgpl", "(?:lesser|library) general public license", ("2", "2.1", "3")),
       ("agpl", "affero general public license", ("1", "3")), ("gfdl", "free documentation license", ("1.1", "1.2", "1.3")))

#: Creative Commons licenses by their conditions, in words and letters.
CREATIVE_COMMONS = (("by", "attribution"), ("by-sa", "attribution share ?alike"), ("by-nc", "attribution non ?commercial"),
                    ("by-nd", "attribution no ?deriv(?:ative)?s?(?: works)?"), ("by-nc-sa", "attribution non ?commercial share ?alike"),
                    ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"))
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _spaced(text: str) -> str:
    return text.lower().replace("-", " ").replace(".", " ")


def license_rules() -> list[Rule]:
    """All rules, the strongest first."""
    rules = []
    for strength, table in enumerate((NOTICES, NAMES, SHORT_NAMES, HINTS), start=1):
        rules += [Rule(label, strength, keyword, pattern)
                  for label, keyword, pattern in (line.split(" | ") for line in table.strip().splitlines())]
    rules += [Rule(i.lower(), 1, "spdx license identifier", f"spdx license identifier {_spaced(i)}") for i in SPDX]
    for family, name, versions in GNU:
        for v in versions:
            number = _spaced(v) + ("(?: 0)?" if "." not in v else "")
            rules += [
                Rule(f"{family}-{v}", 1, "spdx license identifier", f"spdx license identifier {family} {number}(?: only)?"),
                Rule(f"{family}-{v}-or-later", 1, "spdx license identifier", f"spdx license identifier {family} {number} or later"),
                Rule(f"{family}-{v}", 1, name.rpartition(")")[2].strip(), f"{UNDER}gnu {name} (?:v |version )?{number}"),
                Rule(f"{family}-{v}", 2, name.rpartition(")")[2].strip(), f"(?:gnu )?{name} (?:v |version )?{number}"),
                Rule(f"{family}-{v}", 2, family, f"(?:gnu )?{family} ?(?:v ?|version )?{number}"),
                Rule(f"{family}-{v}-or-later", 2, family, f"(?:gnu )?{family} ?(?:v ?|version )?{number} or (?:later|newer)"),
            ]
    for letters, words in CREATIVE_COMMONS:
        short = f"cc {_spaced(letters)}"
        rules += [Rule(f"cc-{letters}", 3, short, short), Rule(f"cc-{letters}", 3, "creative commons", f"creative commons {words}")]
        for v in CC_VERSIONS:
            rules += [Rule(f"cc-{letters}-{v}", 1, short, f"{UNDER}{short} {_spaced(v)}"),
                      Rule(f"cc-{letters}-{v}", 2, short, f"{short} {_spaced(v)}"),
                      Rule(f"cc-{letters}-{v}", 2, "creative commons", f"creative commons {words} {_spaced(v)}")]
    return sorted(rules, key=lambda r: r.strength)
