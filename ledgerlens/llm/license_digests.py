"""Digests of the canonical forms of whole licence texts, with the usual titles and without."""

from __future__ import annotations

#: SPDX identifier and the SHA-256 digests of its text.
WHOLE_TEXTS = {
    "Apache-2.0": [
        "0fbbbf257fb8f8b08e3fe0b61525f09c27656a29c6a14d10a51b7b70da7cdf10",
        "296a35b4f3b6a7e90a68c08362fc50009807cd0dfd4f78f36f4062bd4d202555",
        "37599287c15c2f2ec060c3c3b55bdf69e3bc7a8aeeb9cd57e18800088789538a",
        "5cf9baa8c6c9aae48ed1faae8dc40f433b07ee25c7c8147651f73eda0b6d8643",
        "95f35d79ea3bab75c250549d6a03cef242e0547d78c99e26fcede49936fb0184",
        "c8c1d61893fe269118117851f26d10ecc4931f1d7673e4e2d580818016971c8c",
        "cf817b226b028803d65e797ed2b45e329550c4bdbc9d4a1eca787f01646f8e2a",
        "e87dea5078ce2faaea46d3475af18d30a5c0ac0f09425b60b3e0c6569f72f8d2",
        "f45538b138cf9aea39fa205de037a0bede8305e68281650e7ab809a8b3ebb2f0",
    ],
    "BSD-2-Clause": [
        "03469208ce47639b2a7cd9911342db5e50fd903d87f5e2cf2186abc10153b4c4",
        "326e1c212e3d6ca64decd72383dd96a7f1b1a92af152332406bacff406b88990",
        "5bdcafe9ccb2d5b306dd32441e0c1a600de967cd95d62581c48bc38960d968a6",
        "603d586e4e617fb5ea3f5c07854c0a2f20a38a0f2da5bbf9af5861b6876fb7b1",
        "6cf319eb50a52b5dd2d4abe31f2ed3f68f0dc60d092a3f89984011d794e10cd4",
        "8027774096368556510a578ff4d19ab28b8072aa988cce24dfe85b7afbee8999",
        "925e3306eb4a5616de812ebe7636c82195825e66ae2e33f8b7f4a9697c78b03b",
        "d03847c0c784e47f89622decd56e955b54bc8e975ffd4d8986652fbfc12f8a19",
        "e9cc355b669d642ea9c3b065708c27a04393230e21e383e1bce9f84c45fd79d8",
        "ebe0e57739f88ad746c35a14450cf03ce09f19b161284c2877d7444dbc7d6eea",
    ],
    "BSD-3-Clause": [
        "0f9ddd44e7f5c61805a92c946134a2236c94afc20dcfd3aef4d60a1c6104adc4",
        "18b8c3806553726bfe7a3ec868ea4d82d82dbaed215618da6e21ce04a3e9c1d6",
        "2f8c6e1fbad71537ccf82be397287a98faf8d21ae0d307d8d0201874cbb6705e",
        "655d2ee52f5931cc9274a1042150ea2a1b5b294950931b4ae9c2e5f515b3dcb8",
        "80e928d346053a16374bd8965df8b724bde7813286c7acf4e9c041e405fcddc8",
        "97955c68afdb8814022ecbde347083403b311b9e8798588e101dd3b2cc7d9e48",
        "97b77a3a27c1d04334a25173f50b9d891742641a7de63e879d87ba483aa028e6",
        "ab899150d08a3ccf837f742a20fbd8dd108031100312f3224aa5e2d14e0d60f1",
        "befb3b14a52e89819b52f3b3a57068bb2b8607fe32e649220305ee5f5fb587db",
        "c22af43035f52c5cbe3e5ecd8791188d34ee0e4c7326a9422c3874a1b364bedc",
        "ef6fe619e8097333509a9c0038285c4ad97f27ee88457a76ea63d76365575fa2",
    ],
    "BSL-1.0": [
        "7442addb08927564a6aefb68009afaa4aadf14d9dc8faaae9539cd1b14a7e5e5",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
    "GFDL-1.2-only": [
        "1844ed6d2b561fbfdd001112b0d54bf6641a3753759ca67c09c56216b5770d77",
    ],
    "GFDL-1.3-only": [
        "07c8b0cfe8fdb678ea107b180b63db459696f643ebf58007f46e8c8592bbb6ed",
    ],
    "GPL-1.0-only": [
        "c09d5046968ffc313f446a0e42ef24c680c3aa26b40e3d75b0ad987b918918ec",
    ],
    "GPL-2.0-only": [
        "7014385d892ddc860eb20f4d3ea68bd91d83610814f55d3ba73b2468b58bf8d2",
        "bd52b888e794f2388c02bf345e0acb98859286aeb15f5dcb1cd8e564083a65f9",
    ],
    "GPL-3.0-only": [
        "a4ce2b92d9f1ecb80d6831ccf4fe282a6126f81d8bcfb7af238fa856dc099f14",
        "b44192957f1deca3206424c07310ae70a8b59b51d87db45e1bc4487304b13dad",
    ],
    "ISC": [
        "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a",
        "23651ce8a73abaa8fad9143faad3fca843b5de6baf345008f65c453ea5685fb1",
        "40e6eb51c3b409d93549806b55b249c261dab149d19b56cc163624f39a08b1db",
        "5456fff23cf44064ff54d9d973cf8a7204e2788759d3d01ba3de38afc4515eee",
        "f172f90a892d869d5d840d5f4363218a9b21bdb1bd3925ba9c752d1660134fee",
    ],
    "LGPL-2.0-only": [
        "5ed278b7458346f5a2c8746dfb09beeaef0657f7ec84fcf5661b67b76140b854",
        "62fbbadf77aa58d58c5faefddd29f63ecd0ff7c2f6ce2fb8c83ff136b68b574b",
    ],
    "LGPL-2.1-only": [
        "19d5cec7cfb71e236cf47696f9e7cef4fd5504fb81a1f44dab64fa51d49e09a7",
    ],
    "LGPL-3.0-only": [
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MIT": [
        "0db200e69e7fe3d6fd97bb0cb85c7c1db18fdda1155e76d42b5f102bbb773983",
        "14adafd3ad6d45fa26f6904ed0fb9360d7d4da778e2939ab123c80db4b1ea629",
        "cdf7eb4d2eff9b50da155a421e9753dedde9b24574228636e6f0ed99cfba7733",
        "eb624f8f403d7660216dd0eb1ab0de2ac13d457bd768a8b3b75683c65f89f008",
        "fef0193568afb32d405bf8fb2b5b56724e1df22aeeb3a010ab9013f165a96ba1",
    ],
    "MPL-1.1": [
        "a1b36de49a400e3d3385d5987188db954a084f9876243aa7207cd91de3f24a7b",
    ],
    "MPL-2.0": [
        "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
    ],
    "Unlicense": [
        "e2380bdfe57ca73b01d0b1848a4ee630998d729b260e63082b9267100b4a7229",
    ],
}
