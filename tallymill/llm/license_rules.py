"""License detection rules, in descending order of confidence.

A signature is a regular expression over normalized text: lowercase words separated by single spaces, without
punctuation, so ``CC BY-SA 4.0`` becomes ``cc by sa 4 0``. It starts with a literal word, its keyword, and ends at
a word boundary. ``~n`` between two words matches up to n intervening words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from tallymill.errors import BadInput


@dataclass(frozen=True)
class LicenseRule:
    """Maps a ``signature`` to a license ``label``, with a ``confidence`` from 0 to 1."""

    label: str
    signature: str
    confidence: float

    @property
    def lead(self) -> list[str]:
        """The literal prefix of every match, as a list of words. The first is the keyword."""
        prefix_match = re.match(
            r"[a-z0-9]+(?: [a-z0-9]+)*(?=$| (?![?*{])|\( )", self.signature
        )
        if not prefix_match:
            raise BadInput(
                f"The signature {self.signature!r} does not begin with a plain word"
            )
        return prefix_match[0].split()

    @property
    def pattern(self) -> str:
        """The signature expanded to a regular expression, anchored at the keyword."""
        return (
            "^(?:"
            + re.sub(r" ~(\d+)", r"(?: [^ ]+){0,\1}?", self.signature)
            + ")(?![^ ])"
        )


def _rules(confidence: float, table: str) -> tuple[LicenseRule, ...]:
    return tuple(
        LicenseRule(*line.split(maxsplit=1), confidence)
        for line in table.strip().splitlines()
    )


# SPDX identifiers and canonical license URLs.
_SPDX_IDENTIFIERS = r"""
agpl-3.0        spdx license identifier agpl 3 0( only| or later)?
apache-1.1      spdx license identifier apache 1 1
apache-2.0      spdx license identifier apache 2 0
artistic-2.0    spdx license identifier artistic 2 0
bsd-0-clause    spdx license identifier 0bsd
bsd-2-clause    spdx license identifier bsd 2 clause
bsd-3-clause    spdx license identifier bsd 3 clause
bsd-4-clause    spdx license identifier bsd 4 clause
bsl-1.0         spdx license identifier bsl 1 0
cc0-1.0         spdx license identifier cc0 1 0
epl-1.0         spdx license identifier epl 1 0
epl-2.0         spdx license identifier epl 2 0
gpl-2.0         spdx license identifier gpl 2 0( only| or later)?
gpl-3.0         spdx license identifier gpl 3 0( only| or later)?
isc             spdx license identifier isc
lgpl-2.0        spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.1        spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0        spdx license identifier lgpl 3 0( only| or later)?
mit-0           spdx license identifier mit 0
mit             spdx license identifier mit
mpl-2.0         spdx license identifier mpl 2 0
unlicense       spdx license identifier unlicense
zlib            spdx license identifier zlib
apache-2.0      apache org licenses license 2 0
bsl-1.0         boost org license 1 0( txt)?
cc-by-nc-nd     creativecommons org licenses by (nc nd|nd nc)( \d \d)?
cc-by-nc-sa     creativecommons org licenses by nc sa( \d \d)?
cc-by-nc        creativecommons org licenses by nc( \d \d)?
cc-by-nd        creativecommons org licenses by nd( \d \d)?
cc-by-sa        creativecommons org licenses by sa( \d \d)?
cc-by           creativecommons org licenses by( \d \d)?
cc0-1.0         creativecommons org publicdomain zero( 1 0)?
public-domain   creativecommons org publicdomain mark( 1 0)?
epl-1.0         eclipse org legal epl v10
epl-2.0         eclipse org legal epl (2 0|v20)
agpl            gnu org licenses agpl
gfdl            gnu org (licenses|copyleft) fdl
gpl             gnu org (licenses|copyleft)( old licenses)? gpl
lgpl            gnu org (licenses|copyleft)( old licenses)? (lgpl|lesser)
mpl-2.0         mozilla org( en us)? mpl 2 0
odbl-1.0        opendatacommons org licenses odbl
odc-by-1.0      opendatacommons org licenses by
pddl-1.0        opendatacommons org licenses pddl
bsd-2-clause    opensource org licenses? bsd 2 clause
bsd-3-clause    opensource org licenses? bsd 3 clause
isc             opensource org licenses? isc
mit             opensource org licenses? mit
ofl-1.1         scripts sil org ofl
"""

# Excerpts from license texts and their standard notices.
_LICENSE_TEXTS = r"""
bsl-1.0         permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1         permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode         permission is hereby granted free of charge to any person obtaining a copy of( the unicode)? data files
ncsa            permission is hereby granted free of charge ~20 to deal with the software without restriction
json            permission is hereby granted free of charge ~110 shall be used for good not evil
mit             permission is hereby granted free of charge to any person obtaining a copy
bsd-0-clause    permission to use copy modify and or distribute this software ~10 hereby granted the software is
isc             permission to use copy modify and( or)? distribute this software for any purpose with or without fee
postgresql      permission to use copy modify and distribute this software ~10 and without a written agreement
hpnd            permission to use copy modify and distribute this software and its documentation for any purpose and
bsd-4-clause    redistribution and use in source and binary forms ~100 all advertising materials mentioning
bsd-3-clause    redistribution and use in source and binary forms ~120 to endorse or promote products
bsd-2-clause    redistribution and use in source and binary forms ~60 redistributions in binary form must reproduce
bsd             redistribution and use in source and binary forms
apache-2.0      licensed to the apache software foundation( asf)? under one or more contributor license agreements
mpl-2.0         source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1         contents of this file are subject to the mozilla public license version 1 1
cddl            contents of this file are subject to the terms of the common development and distribution license
zlib            origin of this software must not be misrepresented
unlicense       free and unencumbered software released into the public domain
cc0-1.0         waived all copyright and related or neighbou?ring rights
cc0-1.0         dedicated all copyright and related and neighbou?ring rights ~6 public domain
beerware        stuff is worth it you can buy (me|us) a beer
fsf-permissive  copying and distribution of this file with or without modification are permitted in any medium
fsf-unlimited   unlimited permission to copy (and or distribute|distribute and modify) it
openssl         developed by the openssl project for use in the openssl toolkit
public-domain   author disclaims copyright to this source code
bsd             governed by a bsd style license
mit             governed by an? mit style license
"""

# License names with a version or variant.
_VERSIONED_NAMES = r"""
agpl-3.0        affero general public licen[sc]e ~9 (version |v ?)3( 0)?
lgpl-3.0        lesser general public licen[sc]e ~9 (version |v ?)3( 0)?
lgpl-2.1        lesser general public licen[sc]e ~9 (version |v ?)2 1
lgpl-2.0        library general public licen[sc]e ~9 (version |v ?)2( 0)?
gpl-3.0         general public licen[sc]e( as published ~4 foundation)?( either)? (version |v ?)?3( 0)?
gpl-2.0         general public licen[sc]e( as published ~4 foundation)?( either)? (version |v ?)?2( 0)?
gpl-1.0         general public licen[sc]e( as published ~4 foundation)?( either)? (version |v ?)1( 0)?
gfdl-1.3        free documentation licen[sc]e (version |v ?)?1 3
gfdl-1.2        free documentation licen[sc]e (version |v ?)?1 2
gfdl-1.1        free documentation licen[sc]e (version |v ?)?1 1
apache-2.0      apache( software)? licen[sc]e (version |v ?)?2( 0)?
apache-1.1      apache( software)? licen[sc]e (version |v ?)?1 1
apache-2.0      apache (version |v ?)?2( 0)? licen[sc]ed?
mpl-2.0         mozilla public licen[sc]e (version |v ?)?2( 0)?
mpl-1.1         mozilla public licen[sc]e (version |v ?)?1 1
epl-2.0         eclipse public licen[sc]e (version |v ?)?2( 0)?
epl-1.0         eclipse public licen[sc]e (version |v ?)?1( 0)?
eupl-1.2        european union public licen[sc]e( eupl)? (version |v ?)?1 2
eupl-1.1        european union public licen[sc]e( eupl)? (version |v ?)?1 1
artistic-2.0    artistic licen[sc]e (version |v ?)?2( 0)?
artistic-1.0    artistic licen[sc]e (version |v ?)?1( 0)?
afl-3.0         academic free licen[sc]e( afl)? (version |v ?)?3( 0)?
osl-3.0         open software licen[sc]e( osl)? (version |v ?)?3( 0)?
bsd-0-clause    bsd (0|zero) clause( licen[sc]e)?
bsd-2-clause    bsd (2|two) clause( simplified)?( licen[sc]e)?
bsd-3-clause    bsd (3|three) clause( new or revised| clear)?( licen[sc]e)?
bsd-4-clause    bsd (4|four) clause( original or old)?( licen[sc]e)?
bsd-2-clause    2 clause bsd( licen[sc]e)?
bsd-3-clause    3 clause bsd( licen[sc]e)?
bsd-2-clause    simplified bsd licen[sc]e
bsd-2-clause    freebsd licen[sc]e
bsd-3-clause    new bsd licen[sc]e
bsd-3-clause    modified bsd licen[sc]e
bsd-3-clause    revised bsd licen[sc]e
bsd-4-clause    original bsd licen[sc]e
mit-0           mit no attribution( licen[sc]e)?
cc-by-nc-nd     creative commons attribution non ?commercial no ?deriv(s|atives|ative works)( \d \d)?
cc-by-nc-sa     creative commons attribution non ?commercial share ?alike( \d \d)?
cc-by-nc        creative commons attribution non ?commercial( \d \d)?
cc-by-nd        creative commons attribution no ?deriv(s|atives|ative works)( \d \d)?
cc-by-sa        creative commons attribution share ?alike( \d \d)?
cc-by           creative commons attribution( \d \d)?
cc-by-nc        creative commons namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa        creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-nc        creative commons attribution pas d.?utilisation commerciale
cc-by-sa        creative commons attribution partage dans les m.mes conditions
cc-by-nc        creative commons (atribuci.n|reconocimiento) no ?comercial
cc-by-sa        creative commons (atribuci.n|reconocimiento) compartir ?igual
cc0-1.0         creative commons (zero|cc0)( 1 0)?( universal)?
cc-by-nc-nd     cc by nc nd( \d \d)?
cc-by-nc-sa     cc by nc sa( \d \d)?
cc-by-nc        cc by nc( \d \d)?
cc-by-nd        cc by nd( \d \d)?
cc-by-sa        cc by sa( \d \d)?
cc-by           cc by (\d \d|licen[sc]e)
cc0-1.0         cc0 (1 0|licen[sc]e|public domain)( universal| dedication)?
cdla-permissive community data licen[sc]e agreement permissive
cdla-sharing    community data licen[sc]e agreement sharing
polyform-nc     polyform non ?commercial( licen[sc]e)?
elastic-2.0     elastic licen[sc]e (version |v ?)?2( 0)?
"""

# The three most common license names, matched literally.
_BASE_NAMES = r"""
mit             mit license
apache          apache license
gpl             general public license
"""

# License names without a version.
_NAMES = r"""
agpl            affero (general public licen[sc]e|gpl)
lgpl            lesser( gnu)? (general public licen[sc]e|gpl)
lgpl            library general public licen[sc]e
gpl             general public licence
gpl             gnu (public licen[sc]e|gpl)
gpl             licence publique g.n.rale( gnu)?
gpl             licencia p.blica general( de)?( gnu)?
gfdl            gnu (free documentation licen[sc]e|fdl)
mit             mit (licence|licen[sc]ed|style licen[sc]e|x11 licen[sc]e)
mit             expat licen[sc]e
mit             licensed under( the)?( terms of the)? mit
mit             released under( the)?( terms of the)? mit
mit             licencia mit
apache          apache (licence|licen[sc]ed|software licen[sc]e)
bsd             bsd( style| like)? licen[sc]ed?
afl             academic free licen[sc]e
apsl            apple public source licen[sc]e
artistic        artistic licen[sc]e
blue-oak        blue oak model licen[sc]e
bsl-1.0         boost software licen[sc]e( version 1 0)?
busl            business source licen[sc]e
cddl            common development and distribution licen[sc]e
cecill          cecill( [bc])?( free software)? licen[sc]e
commons-clause  commons clause (licen[sc]e condition|restriction)
cpal            common public attribution licen[sc]e
cpl             common public licen[sc]e
cpol            code project open licen[sc]e
dl-de           datenlizenz deutschland
ecl             educational community licen[sc]e
edl             eclipse distribution licen[sc]e
efl             eiffel forum licen[sc]e
elastic         elastic licen[sc]e
epl             eclipse public licen[sc]e
erlpl           erlang public licen[sc]e
etalab          licence ouverte( open licence| etalab)?
eupl            european union public licen[sc]e
free-art        free art licen[sc]e
free-art        licence art libre
ftl             freetype( project)? licen[sc]e
hippocratic     hippocratic licen[sc]e
ipl             ibm public licen[sc]e
isc             isc licen[sc]ed?
lppl            latex project public licen[sc]e
mpl             mozilla public licen[sc]e
ms-pl           microsoft public licen[sc]e
ms-rl           microsoft reciprocal licen[sc]e
mulan           mulan (permissive software licen[sc]e|psl)
nasa            nasa open source agreement
ncsa            ncsa open source licen[sc]e
npl             netscape public licen[sc]e
odbl-1.0        open( data commons open)? database licen[sc]e
odc-by-1.0      open data commons attribution licen[sc]e
ofl-1.1         open font licen[sc]e( version 1 1)?
ogl             open government licen[sc]e
openldap        openldap public licen[sc]e
openssl         openssl licen[sc]e
opl             open publication licen[sc]e
osl             open software licen[sc]e
pddl-1.0        public domain dedication and licen[sc]e
php             php licen[sc]e
postgresql      postgresql licen[sc]e
psf             python software foundation licen[sc]e
qpl             q public licen[sc]e
rail            responsible ai licen[sc]e
rpl             reciprocal public licen[sc]e
ruby            ruby licen[sc]e
sleepycat       sleepycat( public)? licen[sc]e
spl             sun public licen[sc]e
sspl            server side public licen[sc]e
unicode         unicode( inc)? licen[sc]e( agreement)?
upl             universal permissive licen[sc]e
vim             vim licen[sc]e
w3c             w3c( software)?( notice)?( and)?( document)? licen[sc]e
x11             x11 licen[sc]e
zlib            zlib( libpng)? licen[sc]e
zpl             zope public licen[sc]e
"""

# Abbreviations, and notices that do not name a specific license.
_HINTS = r"""
agpl-3.0        agplv3
agpl-3.0        agpl (version |v ?)?3( 0)?
lgpl-3.0        lgplv3
lgpl-3.0        lgpl (version |v ?)?3( 0)?
lgpl-2.1        lgplv2 1
lgpl-2.1        lgpl (version |v ?)?2 1
gpl-3.0         gplv3
gpl-3.0         gpl (version |v ?)?3( 0)?
gpl-2.0         gplv2
gpl-2.0         gpl (version |v ?)?2( 0)?
gpl-3.0         gnu gpl (version |v ?)?3( 0)?
gpl-2.0         gnu gpl (version |v ?)?2( 0)?
mpl-2.0         mpl (version |v ?)?2 0
eupl-1.2        eupl (version |v ?)?1 2
cddl            cddl (version |v ?)?1 [01]
odbl-1.0        odbl( v?1 0)?
rail            openrail( m)?
unlicense       unlicense( org)?
wtfpl           wtfpl
beerware        beerware( licen[sc]e)?
cc              creative commons (licen[sc]ed?|lizenz)
public-domain   released (in|into|to) the public domain
public-domain   placed (in|into) the public domain
public-domain   dedicated to the public domain
public-domain   public domain mark
non-commercial  non commercial (use|purposes) only
non-commercial  noncommercial (use|purposes) only
no-training     text and data mining ~8 (reserved|prohibited)
proprietary     end user licen[sc]e agreement
proprietary     proprietary and confidential
proprietary     unauthorized (copying|reproduction|distribution|use) ~12 prohibited
proprietary     reproduced ~30 without( the)?( prior| express){0,2} written (permission|consent)
rights-reserved all rights reserved
rights-reserved alle rechte vorbehalten
rights-reserved tous droits r.serv.s
rights-reserved todos los derechos reservados
"""

BASE_RULES = _rules(0.8, _BASE_NAMES)

LICENSE_RULES = (
    *_rules(1.0, _SPDX_IDENTIFIERS),
    *_rules(0.95, _LICENSE_TEXTS),
    *_rules(0.9, _VERSIONED_NAMES),
    *BASE_RULES,
    *_rules(0.8, _NAMES),
    *_rules(0.6, _HINTS),
)
